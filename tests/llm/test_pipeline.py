from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from orderloom.operators.frames import materialize
from tests.llm.support import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def run_pipeline_stages(spark, docs_df):
    results = []
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df)
    return results


def collect_doc_ids(df):
    return [row.doc_id for row in df.orderBy("doc_id").collect()]


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    original = generate_text(1, 200)
    # The email address and the uppercase text are synthetic test data.
    texts = [
        (None, generate_text(2, 50)),
        (1, original),
        (1, original),
        (2, f"{original} and so on"),
        (3, None),
        (4, ""),
    ]
    texts += [
        (5, generate_text(5, 50).upper()),
        (6, f"{generate_text(6, 50)} jo@mail.example"),
        (7, generate_text(7, 30_000)),
    ]
    docs_df = table(spark, [(*row, None, None) for row in texts]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = with_clashing_columns(docs_df)
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results = (
        run_pipeline_stages(spark, docs_df)
    )

    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    assert collect_doc_ids(filtered_df) == [None, 1, 1, 2, 6, 7]
    assert (
        collect_doc_ids(deduplicated_df)
        == collect_doc_ids(redacted_df)
        == [None, 1, 6, 7]
    )
    redacted_row = redacted_df.where("doc_id = 6").first()
    assert (
        redacted_row.text == f"{generate_text(6, 50)} [EMAIL]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert {collect_doc_ids(mixed_df).count(doc_id) for doc_id in (None, 1, 6, 7)} == {
        1,
        2,
    }
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(plain_ids(row.text)) + 1 for row in mixed_df.collect()
    )


def test_all_stages_handle_empty_input(spark):
    assert [
        result_df.count()
        for result_df in run_pipeline_stages(spark, make_documents(spark, []))
    ] == [0] * 5


def test_packs_sample_into_nearly_full_sequences(spark, sample):
    sizes_df = (
        run(spark, sample).groupBy("sequence_id").agg(F.sum("length").alias("size"))
    )
    max_size, mean_size = sizes_df.agg(F.max("size"), F.avg("size")).first()
    assert max_size == 1024 and mean_size > 950
