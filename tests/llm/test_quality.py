import numpy as np
import pyarrow as pa

from orderloom.llm import queries
from orderloom.llm.quality import (
    QUALITY_METRICS,
    RULES,
    RuleCascade,
    Rule,
    RuleEstimate,
    with_quality_metrics,
)
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

CLEAN_TEXT = generate_text(1, 60)
# Synthetic texts keyed by rule name, each containing the one defect that rule detects.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 9),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "words_too_short": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "words_too_long": " ".join(word * 8 for word in CLEAN_TEXT.split()),
    "repeated_lines": "".join(
        f"{generate_text(line, 12)}\nshare\nlike\n" for line in range(6)
    ),
    "doubled_words": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a b c 😀",
    "x\n\nx\n \n \nx\r\nx",
    "a a a a a a",
    generate_text(3, 200_000),
]


def test_quality_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "é#\x0bb|\n \né#\x0bb|\n \n",
        "a b c d e f x a b c d e f",
        "a b c d e A b c d e",
        "a b c d\na b c d",
    ]
    metrics_df = (
        with_quality_metrics(make_documents(spark, texts))
        .orderBy("doc_id")
        .select(*QUALITY_METRICS, "base_failed")
    )
    assert [tuple(row) for row in metrics_df.collect()] == [
        (0, 0, 0, 0, 0, True),
        (4, 8, 4, 1, 0, True),
        (13, 13, 0, 0, 12, True),
        (10, 10, 0, 0, 0, False),
        (8, 8, 0, 1, 0, True),
    ]


def test_repeated_word_ratio_passes_at_exactly_20_percent(spark):
    template = f"{generate_text(4, 5)} {{}} {generate_text(4, 5)}"
    metrics_df = with_quality_metrics(
        make_documents(
            spark,
            [
                template.format(generate_text(5, 40)),
                template.format(generate_text(5, 39)),
            ],
        )
    )
    assert_same_rows(
        metrics_df.select("doc_id", "base_failed"), [(0, False), (1, True)]
    )


def test_each_rule_detects_its_defect_regardless_of_order():
    texts = pa.array([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    for rules in (RULES, RULES[::-1]):
        assert RuleCascade(rules).first_failures(texts).to_pylist() == [
            None,
            *LOW_QUALITY_TEXTS,
        ]


def test_later_rules_skip_rejected_texts():
    batch_sizes = []

    def make_max_words_rule(max_words):
        return Rule(
            f"over {max_words}",
            lambda batch: batch_sizes.append(len(batch.texts))
            or batch.n_words > max_words,
        )

    RuleCascade(tuple(map(make_max_words_rule, (3, 1, 0, 9)))).first_failures(
        pa.array(["a", "a b", "a b c", "a b c d"])
    )
    assert batch_sizes == [4, 3, 1]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_predicate(batch):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return batch.n_words < 30

    rules = [
        Rule("idle", lambda batch: batch.n_words < 0),
        Rule("slow", slow_predicate),
        Rule("fast", lambda batch: batch.n_words < 20),
    ]
    cascade = RuleCascade.planned(
        make_documents(spark, [generate_text(n, n) for n in range(40)]),
        rules,
        sample_size=25,
    )
    assert [rule.name for rule in cascade.rules] == ["fast", "slow", "idle"]
    assert (
        RuleEstimate(rules[0], 0.1, 1.0).rank < RuleEstimate(rules[0], 0.9, 10.0).rank
    )


def test_edge_cases_and_sample_match_sql(spark, sample, tmp_path):
    make_documents(
        spark, [*EDGE_CASE_TEXTS[:-1], CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for source in (str(tmp_path), sample):
        assert_matches_sql(
            queries.quality_verdicts(spark, source), "quality_verdicts", source
        )


def test_verdicts_agree_with_labels(spark, larger_sample):
    labels_df = spark.read.parquet(f"{larger_sample}/labels.parquet")
    verdicts = (
        queries.quality_verdicts(spark, larger_sample)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in verdicts if row.quality and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in verdicts if not row.quality]) < 0.05


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rows = [
        (None, CLEAN_TEXT, None, None),
        *[(1, CLEAN_TEXT, "en", "a")] * 2,
        *((2, text, "en", "a") for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    cascade = RuleCascade.planned(docs_df)
    assert_same_rows(cascade.keep(docs_df), docs_df.where("length(text) > 100"))
    verdicts_df = cascade.judge(docs_df)
    assert (
        sorted(verdicts_df.columns) == sorted(docs_df.columns)
        and verdicts_df.where("kept").count() == 4
    )


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert (
        RuleCascade.planned(docs_df).judge(with_quality_metrics(docs_df)).collect()
        == []
    )
