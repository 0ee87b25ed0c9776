from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.llm import pii, quality, queries, recipe
from orderloom.llm.token_counts import (
    KEYS,
    NegativeTotalError,
    TokenTotals,
    delete_deltas,
    insert_deltas,
    revision_deltas,
    with_token_counts,
)
from tests.llm.support import (
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TOKEN_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"
BALANCE_COLUMNS = [*KEYS, "n_docs", "n_tokens"]


@pytest.fixture
def totals(spark, target):
    return TokenTotals(spark, target)


def test_delta_batches_are_applied_exactly_once(spark, totals):
    rows = [
        ("a", "en", "v1", 10),
        ("a", "en", "v1", 5),
        ("a", "en", "v2", 7),
        (None, None, "v1", 3),
    ]
    counts_df = table(spark, rows, TOKEN_COUNTS_SCHEMA)
    deltas_df = delete_deltas(counts_df.where("n_tokens = 5")).unionByName(
        revision_deltas(counts_df.where("n_tokens = 10"), F.lit(4))
    )
    assert totals.commit("day 1/a-b", insert_deltas(counts_df)) and totals.commit(
        2, deltas_df
    )
    assert not totals.commit("day 1/a-b", insert_deltas(counts_df)) and not TokenTotals(
        spark, totals.path
    ).commit(2, deltas_df)

    assert totals.batches() == ["day 1/a-b", "2"]
    assert_same_rows(
        totals.read(),
        [
            ("a", "en", "v1", 1, 4, 2, 15, 1, -5, 1, -6),
            ("a", "en", "v2", 1, 7, 1, 7, 0, 0, 0, 0),
            (None, None, "v1", 1, 3, 1, 3, 0, 0, 0, 0),
        ],
    )
    assert totals.read("day 1/a-b").agg(F.sum("n_tokens")).first()[0] == 25


def test_batch_is_not_committed_on_failure_or_negative_total(spark, totals):
    counts_df = table(spark, [("a", "en", "v1", 10)], TOKEN_COUNTS_SCHEMA)
    with pytest.raises(PySparkException):
        totals.commit(
            1,
            insert_deltas(
                counts_df.withColumn("n_tokens", F.raise_error("lost").cast("long"))
            ),
        )
    with pytest.raises(NegativeTotalError):
        totals.commit(1, delete_deltas(counts_df))
    assert totals.read().collect() == [] and totals.commit(1, insert_deltas(counts_df))
    assert_same_rows(totals.read().select(BALANCE_COLUMNS), [("a", "en", "v1", 1, 10)])


def test_totals_match_full_recount_for_each_tokenizer(spark, sample, target, plain_ids):
    docs_df = recipe.read_table(spark, sample, "documents")
    cleaned_df = pii.redact_documents(quality.RuleCascade(quality.RULES).keep(docs_df))
    corpora = {"inserted_tokens": docs_df.collect(), "n_tokens": cleaned_df.collect()}
    for file in (
        recipe.TRAINING_TOKENIZER,
        recipe.STORE_TOKENIZER,
        recipe.TRAINING_TOKENIZER,
    ):
        result_df = queries.token_totals(spark, sample, target, file)
        tokenizer_totals = result_df.where(
            F.col("tokenizer").startswith(file.removesuffix(".json"))
        ).collect()
        for total_column, rows in corpora.items():
            expected = Counter()
            for row in rows:
                expected[row.source, row.lang] += len(plain_ids(row.text, file))
            assert (
                Counter(
                    {
                        (row.source, row.lang): row[total_column]
                        for row in tokenizer_totals
                    }
                )
                == expected
            )


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_batch(
    spark, totals, vocabulary, plain_ids
):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, None, None),
        (1, "", None, None),
        (2, long_text, "en", "a"),
        (2, long_text, "en", "a"),
    ]
    totals.commit(
        1, insert_deltas(with_token_counts(make_documents(spark, []), vocabulary))
    )
    totals.commit(
        2,
        insert_deltas(
            with_token_counts(with_clashing_columns(table(spark, rows)), vocabulary)
        ),
    )
    expected = [
        (None, None, vocabulary.version, 2, 0),
        ("a", "en", vocabulary.version, 2, 2 * len(plain_ids(long_text))),
    ]
    assert_same_rows(totals.read().select(BALANCE_COLUMNS), expected)
