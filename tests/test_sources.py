"""Test source readers and crash-safe table writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.errors import MissingColumnsError, SourceNotFoundError
from orderloom.operators.frames import create_small_dataframe, materialize
from orderloom.sources.change_log import ChangeLog, Ledger
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.loading import load_table
from orderloom.sources.readers import CSV_LINE_BREAKS_SETTING, Source
from orderloom.sources.schemas import ROLE_COLUMNS, to_ddl
from orderloom.sources.tables import Table
from orderloom.workspace import CHECKPOINT_SETTING, shared_folder
from tests.support import assert_same_rows, order

PAIRS_SCHEMA = "id bigint, part string"


def make_pairs_df(spark, *rows):
    return create_small_dataframe(spark, rows, PAIRS_SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_each_format_with_declared_schema(spark, tmp_path, file_format):
    rows = [order(1, None, currency=" eur"), order(2, day="soon", amount=None)]
    source_df = create_small_dataframe(spark, rows, to_ddl(ROLE_COLUMNS["orders"]))
    path = f"{tmp_path}/raw_orders.{file_format}"
    source_df.write.save(path, file_format, header=True, ignoreLeadingWhiteSpace=False)
    result_df = (
        Source(spark, str(tmp_path)).snapshot("orders").select(source_df.columns)
    )
    assert result_df.dtypes == source_df.dtypes
    assert_same_rows(result_df, rows)


def test_reads_source_from_catalog_view(spark):
    spark.sql("CREATE DATABASE shop")
    spark.sql(
        "CREATE VIEW shop.raw_rates AS SELECT 'EUR' currency, 1.5 rate_to_usd, DATE '2024-05-01' date"
    )
    source = Source(spark, "catalog:shop")
    assert_same_rows(source.snapshot("exchange_rates"), [("EUR", 1.5, "2024-05-01")])
    with pytest.raises(SourceNotFoundError):
        source.snapshot("orders")


def test_invalid_source_errors_include_source_name(spark, empty, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="raw_orders lacks the columns date, rate_to_usd"
    ):
        Source(spark, empty).snapshot("exchange_rates", table="raw_orders")
    with pytest.raises(ValueError, match="Unknown source role 'refunds'"):
        Source(spark, empty).snapshot("refunds")
    with pytest.raises(SourceNotFoundError, match="raw_customers"):
        Source(spark, str(tmp_path)).snapshot("customers")


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        urlparse(path).path.startswith(urlparse(shared_folder(spark)).path)
        for path in paths
    )


def make_stub_session(master, conf, app_id="first"):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, applicationId=app_id
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_shared_folder_setting():
    assert (
        shared_folder(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_local_session_defaults_to_one_shared_folder_per_application():
    first_dir, same_app_dir, other_app_dir = (
        shared_folder(make_stub_session("local[2]", {}, app_id))
        for app_id in ("a", "a", "b")
    )
    assert (
        first_dir == same_app_dir != other_app_dir and Path(first_dir).parent.is_dir()
    )


def test_csv_source_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    lines = (f"EUR,1.5,day {i}\n" for i in range(5000))
    (tmp_path / "raw_rates.csv").write_text(
        "".join(["currency,rate_to_usd,date\n", *lines])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    session.conf.set(CSV_LINE_BREAKS_SETTING, "false")
    rates_df = Source(session, str(tmp_path)).snapshot("exchange_rates")
    assert (
        rates_df.distinct().count() == 5000
        and rates_df.select(F.spark_partition_id()).distinct().count() > 1
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, target):
    texts = [
        " a ",
        "\ta\t",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\r",
        "#a",
        "007",
    ]
    texts += [
        "Ю\N{GRINNING FACE}",
        "x" * 100_000,
        "null",
        "\\N",
        " ",
        "part",
        "\x00",
        "a\x00b",
        "\u2028\x85",
    ]
    rows = [*enumerate(texts), (None, "no id"), (100, None)]
    write_csv(make_pairs_df(spark, *rows, (101, "")), target, mode="error")
    assert_same_rows(read_csv(spark, target, {"id": "bigint"}), [*rows, (101, None)])


def test_load_with_duplicate_keys_preserves_table_and_overwrites_fallback_csv(
    spark, target
):
    table = Table(spark, target)
    csv_path = f"{target}.csv"
    valid_rows = [(1, "a"), (None, "b"), (None, "c")]
    assert load_table(make_pairs_df(spark, *valid_rows), table, "id", csv_path).loaded
    for duplicate_rows in ([(2, "x"), (2, "y")], [(3, "z"), (3, "z")]):
        result = load_table(
            make_pairs_df(spark, *duplicate_rows), table, "id", csv_path
        )
        assert (result.written_to, result.location) == ("csv", csv_path)
        assert "more than once" in result.reason
        assert_same_rows(table.read(), valid_rows)
        assert_same_rows(read_csv(spark, csv_path, {"id": "bigint"}), duplicate_rows)


def test_replace_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Table(session, target, F.col("part"))
    for rows in ([(1, "a"), (2, "b")], [(3, "b")], []):
        table.replace(make_pairs_df(session, *rows))
        assert_same_rows(table.read(), rows)


@pytest.mark.parametrize(("chosen", "expected"), [(None, "64"), ("0", "0")])
def test_concurrent_writer_limit_stays_set_for_other_threads_after_write(
    spark, target, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen:
        session.conf.set(conf_key, chosen)
    Table(session, target, F.col("part")).replace(
        make_pairs_df(session, (1, "a"), (2, "b"))
    )
    assert session.conf.get(conf_key) == expected


def test_rewrite_modifies_only_target_partitions_and_can_empty_one(spark, target):
    table = Table(spark, target, F.col("part"))
    table.replace(make_pairs_df(spark, (1, "a"), (2, "b"), (3, "c"), (4, "c")))
    unaffected_files = set(Path(target).glob("*=a/*"))
    table.rewrite(
        table.read(["b", "c"]).where("id = 4"),
        ["b", "c", "d"],
        added=make_pairs_df(spark, (5, "d")),
    )
    assert_same_rows(table.read(), [(1, "a"), (4, "c"), (5, "d")])
    assert unaffected_files and set(Path(target).glob("*=a/*")) == unaffected_files


def test_rewrite_failure_during_staging_leaves_table_unchanged(spark, target):
    table = Table(spark, target)
    table.replace(make_pairs_df(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.rewrite(
            table.read().withColumn("part", F.raise_error("stopped").cast("string"))
        )
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("partitions", [None, ["a"]])
def test_next_writer_completes_rewrite_interrupted_during_copy(
    spark, target, monkeypatch, partitions
):
    table = Table(spark, target, F.col("part"))
    table.replace(make_pairs_df(spark, (1, "a"), (2, "a"), (0, "b")))
    original_save = Table._save

    def simulate_partial_write(self, df, path, **options):
        original_save(self, df.limit(1) if path == target else df, path, **options)
        if path == target:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_save", simulate_partial_write)
        table.rewrite(
            table.read(partitions).withColumn("id", F.col("id") * 10), partitions
        )

    # Even before recovery, readers see the complete new data and never the partial write.
    assert not table.is_complete()
    for read_fn in (
        table.read,
        table.read_for_update,
        lambda: spark.read.parquet(target).select("id", "part"),
    ):
        assert_same_rows(read_fn(), [(10, "a"), (20, "a"), (0, "b")])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_row_error_during_load_preserves_table_and_writes_no_csv(
    spark, target, partition_by
):
    table = Table(spark, target, partition_by and F.col(partition_by))
    table.replace(make_pairs_df(spark, (1, "a")))
    failing_col = F.when(F.col("id") == 999, F.raise_error("bad row")).otherwise("b")
    with pytest.raises(PySparkException, match="bad row"):
        load_table(
            spark.range(1000).withColumn("part", failing_col),
            table,
            "id",
            f"{target}.csv",
        )
    assert_same_rows(table.read(), [(1, "a")])
    assert not Path(f"{target}.csv").exists()


def test_change_log_upserts_deletes_and_skips_batches_before_snapshot(spark, target):
    change_log = ChangeLog(spark, target, PAIRS_SCHEMA, ["id"], snapshot_every=3)
    batches = [
        [(1, "a"), (2, "a"), (None, "a")],
        [(1, "b"), (2, "gone")],
        [(None, "c")],
        [(2, "d"), (1, "gone")],
    ]
    state = {}
    for batch_id, rows in enumerate(batches):
        previous_state = state
        state = {
            key: value for key, value in (state | dict(rows)).items() if value != "gone"
        }
        for _attempt in range(2):
            change_log.upsert(
                batch_id,
                make_pairs_df(spark, *rows),
                delete_where=F.col("part") == "gone",
            )
        assert_same_rows(change_log.read(), state.items())
        assert_same_rows(change_log.read(before=batch_id), previous_state.items())
    assert len({Path(path).parent for path in change_log.read().inputFiles()}) == 2


def test_ledger_upsert_is_idempotent_and_drops_all_zero_totals(spark, target):
    schema = "id bigint, orders bigint, cents bigint"
    ledger = Ledger(spark, target, schema, ["id"], snapshot_every=2)
    batches = [
        [(1, 1, 500), (2, 1, 0), (3, 1, 70)],
        [(1, 1, 250), (3, -1, -70)],
        [(1, -1, -500)],
    ]
    for batch_id, rows in enumerate(batches):
        for _attempt in range(2):
            ledger.upsert(batch_id, create_small_dataframe(spark, rows, schema))
    assert_same_rows(ledger.read(), [(1, 1, 250), (2, 1, 0)])
