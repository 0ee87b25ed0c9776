"""Test the generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import near_matches
from orderloom.operators.components import connected_components
from orderloom.operators.concurrency import run_concurrently
from orderloom.operators.frames import create_small_dataframe, sort_with_salt
from orderloom.operators.heavy_keys import find_heavy_keys
from orderloom.operators.joins import Lookup, lookup_join
from orderloom.operators.keys import (
    KeyCheckResult,
    check_key_uniqueness,
    latest_per_key,
)
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.ranking import exact_medians, with_ranks
from orderloom.operators.sampling import repeatable_sample
from tests.support import assert_same_rows, collect_rows


def make_skewed_df(spark, num_rows=6000):
    """Build a 12-partition DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 500)
    return spark.range(0, num_rows, numPartitions=12).withColumn("key", key)


def largest_partition_share(df):
    sizes = Counter(
        partition for (partition,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how, null_safe):
    df = make_skewed_df(strained)
    lookup_df = create_small_dataframe(
        strained,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")],
        "key bigint, tag string",
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    joined_df = lookup_join(
        df, Lookup.measured(lookup_df), ["key"], how, null_safe=null_safe
    )
    assert_same_rows(
        joined_df, df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_salted_join_distributes_hot_key_across_tasks(strained):
    lookup = Lookup.stored(
        strained.range(500).select(F.col("id").alias("key"), F.lit("x").alias("tag"))
    )
    joined_df = lookup_join(make_skewed_df(strained), lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


def test_lookup_size_accounts_for_value_length(spark):
    long_text = F.repeat(F.lit("x"), 100_000)
    for value in (long_text, F.struct("id", long_text)):
        assert Lookup.measured(
            spark.range(10).select(value.alias("value"))
        ).fits_broadcast
        assert not Lookup.measured(
            spark.range(1000).select(value.alias("value"))
        ).fits_broadcast


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 300 == 1, -2)
        .otherwise(F.col("id"))
    )
    estimates = {
        row.key: row.estimate
        for row in find_heavy_keys(spark.range(0, 300_000, 1, 4), key, 0.002).collect()
    }
    assert estimates == pytest.approx({-1: 100_000, -2: 1000}, abs=0.00022 * 300_000)


def test_latest_per_key_returns_entire_row_regardless_of_partitioning(spark):
    rows = [
        (1, None, 9, "undated"),
        (1, 5, 1, "older"),
        (1, 5, 2, None),
        (None, None, 3, "a"),
        (None, None, 4, "b"),
    ]
    df = create_small_dataframe(
        spark, rows, "key bigint, time bigint, position bigint, `odd.name` string"
    )
    for num_partitions in (1, 5):
        assert_same_rows(
            latest_per_key(
                df.repartition(num_partitions), ["key"], ["time", "position"]
            ),
            rows[2::2],
        )


def test_key_check_does_not_count_nulls_as_duplicates(spark):
    df = create_small_dataframe(
        spark, [(key,) for key in (1, 1, 1, 2, None, None)], "key bigint"
    )
    assert check_key_uniqueness(df, "key") == KeyCheckResult(
        row_count=6, null_key_rows=2, repeated_keys=1
    )


def test_salted_sort_orders_rows_and_splits_hot_key(strained):
    sorted_df = sort_with_salt(make_skewed_df(strained), "key")
    keys = [-1 if row.key is None else row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert largest_partition_share(sorted_df) < 0.4


def test_ties_share_a_rank_and_leave_gaps(spark):
    df = create_small_dataframe(spark, [(10,), (10,), (5,), (0,)], "value bigint")
    assert_same_rows(with_ranks(df, rank="value"), [(10, 1), (10, 1), (5, 3), (0, 4)])


def test_ranks_and_medians_across_many_buckets(strained):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-2, 10 ** rng.randrange(10)))
        for _ in range(900)
    ]
    rows += [("one", 4), ("two", 1), ("two", 2**40)]
    df = create_small_dataframe(strained, rows, "team string, value bigint")
    expected = [
        (team, value, 1 + sum(other > value for _, other in rows))
        for team, value in rows
    ]
    assert_same_rows(with_ranks(df, rank="value"), expected)
    medians = {
        team: statistics.median(value for other, value in rows if other == team)
        for team in dict(rows)
    }
    assert_same_rows(exact_medians(df, "value", ["team"]), medians.items())


def test_ordered_groups_match_window_functions_and_split_identical_rows(strained):
    df = (
        make_skewed_df(strained)
        .dropna()
        .select("key", F.when(F.col("id") % 7 == 0, F.col("id")).alias("time"))
    )
    value = F.coalesce("time", F.lit(3))
    groups = OrderedGroups.of(df, "key", ["time"])
    assert (
        max(size for _, size in groups.sliced.groupBy("_slice").count().collect())
        < 0.4 * df.count()
    )

    annotated = groups.annotate(
        running_sums={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    window = Window.partitionBy("key").orderBy("time")
    running_total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    assert_same_rows(
        annotated.rows,
        df.select(
            "*", running_total, F.lag(value).over(window), F.lead(value).over(window)
        ),
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(1000, 3000)),
        *((-5, leaf) for leaf in range(5000, 6000)),
        (9000, 9000),
    ]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(300)] * 2

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_near_pairs_match_brute_force_across_window_and_tile_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(near_matches, "_WINDOW", 3)
    monkeypatch.setattr(near_matches, "_TILE", 2)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaab\N{GRINNING FACE}", k=rng.randrange(1, 9)))
        for _ in range(300)
    ]
    rows = [(i, i % 2, text) for i, text in enumerate(texts)]
    pairs = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    result_df = near_matches.find_near_pairs(
        create_small_dataframe(spark, rows, "id bigint, block bigint, text string")
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] <= 1])


def test_near_pairs_compare_long_strings_without_truncation(spark):
    text = "".join(random.Random(4).choices("abcdef", k=20_000))
    texts = [
        text,
        text[:-1] + "!",
        text[:10_240] + text[10_241:],
        "?" + text,
        text[:-2] + "??",
    ]
    df = create_small_dataframe(
        spark,
        [(i, 0, text) for i, text in enumerate(texts)],
        "id bigint, block bigint, text string",
    )
    assert_same_rows(
        near_matches.find_near_pairs(df),
        [(0, other_id, 0, 1) for other_id in (1, 2, 3)],
    )


def test_sample_depends_only_on_rows_and_seed(spark):
    df = spark.range(20_000).withColumn("same", F.lit(None).cast("string"))
    sampled_rows = collect_rows(repeatable_sample(df, F.lit(0.1), seed=1))
    assert 1800 < len(sampled_rows) == len(set(sampled_rows)) < 2200
    assert_same_rows(
        repeatable_sample(df.repartition(7), F.lit(0.1), seed=1), sampled_rows
    )
    assert (
        len(
            set(sampled_rows)
            & set(collect_rows(repeatable_sample(df, F.lit(0.1), seed=2)))
        )
        < 300
    )


def test_sample_returns_requested_fraction_of_duplicate_rows(spark):
    duplicates_df = spark.range(250_000).select(F.lit("same").alias("value"))
    assert repeatable_sample(duplicates_df, F.lit(0.1), seed=1).count() == 25_000


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
