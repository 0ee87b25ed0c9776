from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, recipe
from orderloom.llm.mixing import mix_corpus, named_weights, plan_mix, cyclic_weights
from orderloom.llm.words import word_count
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"


def collect_targets(plan):
    return {row.source: row.target for row in plan.rows.collect()}


def test_assigns_weights_in_code_point_order_and_redistributes_all_excess(strained):
    sizes = {"Z": 10, "a": 50, "é": 100, "￿": 0, "😀": 140, None: 100}
    docs = table(
        strained,
        [(1, source, size) for source, size in sizes.items()],
        DOCUMENT_SIZES_SCHEMA,
    )
    assert collect_targets(recipe.plan_mix(docs, "size")) == {
        "Z": 20,
        "a": 100,
        "é": 120,
        "￿": 0,
        "😀": 240,
        None: 120,
    }


def test_max_rate_caps_targets_when_budget_exceeds_capacity(spark):
    docs = table(
        spark,
        [(1, "a", 10), (2, "b", 30), (3, "c", 5), (4, None, 5)],
        DOCUMENT_SIZES_SCHEMA,
    )
    plan = plan_mix(
        docs, "size", named_weights({"a": 1, "b": 1.5}), budget=9, max_rate=3
    )
    assert collect_targets(plan) == {"a": 30, "b": 90, "c": 0, None: 0}


def test_copy_counts_use_seeded_stochastic_rounding_of_sampling_rate(spark):
    source = F.when(F.col("id") < 6000, "hot").otherwise("rare").alias("source")
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), source)
    plan = plan_mix(docs, F.lit(1), cyclic_weights([3, 5]), budget=1, max_rate=4)
    mixed = mix_corpus(docs, plan).collect()
    copies = Counter(row.doc_id for row in mixed)
    assert {copies[doc_id] for doc_id in range(6000)} == {0, 1} and {
        copies[n] for n in range(6000, 8000)
    } == {2, 3}
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 3000, "rare": 5000}, rel=0.04
    )
    assert_same_rows(mix_corpus(docs.repartition(5), plan), mixed)
    assert sorted(mix_corpus(docs, plan, seed=1).collect()) != sorted(mixed)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(queries.source_mix(spark, sample), "source_mix", sample)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rows = [
        (None, "a b", None, None),
        (1, generate_text(1, 100_000), "en", "a"),
        (2, None, "en", "a"),
        (2, None, "en", "a"),
    ]
    docs = with_clashing_columns(table(spark, [*rows, (3, "", "en", "blank")]))
    mixed = mix_corpus(
        docs,
        plan_mix(docs, word_count("text"), cyclic_weights([1]), budget=2, max_rate=2),
    )
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, docs.where("source is distinct from 'blank'").collect() * 2)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert mix_corpus(docs, recipe.plan_mix(docs, word_count("text"))).collect() == []
