"""Quality rules, run as a short-circuit cascade ordered by rejection rate per unit cost.

Each rule is profiled on a sample to estimate its CPU cost and rejection rate. The rule with the most rejections per
second runs first, and each later rule evaluates only the remaining documents. The order affects the total cost and
which rule is reported as failing, but never whether a document is kept.

Rows are evaluated independently, so duplicate rows get the same result and no shuffle is needed. Null text is
treated as empty and fails the minimum word count. Texts are never truncated. Other columns pass through, unless an
output column of the same name overwrites them. Empty input produces an empty result.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, splitmix64
from orderloom.llm.tasks import (
    bounded_sample,
    map_batches,
    make_text_udf,
    split_text_batches,
    sanitize_text,
)
from orderloom.llm.words import hash_string_lists, hash_ngrams, hash_words

SAMPLE_SIZE = 2_000
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class TextBatch:
    """A batch of texts with the per-text metrics used by quality rules, computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def keep(self, indices: np.ndarray) -> Self:
        """Return a batch of the texts at `indices`, reusing the word hashes if they are already cached."""
        subset = type(self)(self.texts.take(indices))
        if "_words" in vars(self):
            subset._words = self._words.take(indices)
        return subset

    @cached_property
    def _bytes(self) -> RaggedArray:
        return RaggedArray.of_texts(self.texts)

    @cached_property
    def _words(self) -> RaggedArray:
        return hash_words(self.texts)

    @cached_property
    def _lines(self) -> RaggedArray:
        lines = pc.split_pattern(self.texts, "\n")
        return hash_string_lists(
            lines, pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
        )

    @cached_property
    def _is_space(self) -> np.ndarray:
        data = self._bytes.values
        return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))

    @cached_property
    def n_words(self) -> np.ndarray:
        can_start_word = np.append(True, self._is_space)
        can_start_word[self._bytes.offsets] = True
        return self._bytes.count(can_start_word[:-1] & ~self._is_space)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        return pc.utf8_length(self.texts).to_numpy() - self._bytes.count(self._is_space)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._bytes.count(
            np.isin(self._bytes.values, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
        )

    @cached_property
    def n_capitals(self) -> np.ndarray:
        data = self._bytes.values
        return self._bytes.count((data >= ord("A")) & (data <= ord("Z")))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._lines.lengths

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        _, first_indices = np.unique(
            _salt_hashes_by_row(self._lines), return_index=True
        )
        return self.n_lines - np.bincount(
            self._lines.rows[first_indices], minlength=len(self._lines)
        )

    @cached_property
    def n_doubled_words(self) -> np.ndarray:
        """Number of words identical to the preceding word."""
        words = self._words
        is_doubled = np.zeros(len(words.values) + 1, bool)
        is_doubled[1:-1] = words.values[1:] == words.values[:-1]
        is_doubled[words.offsets] = False
        return words.count(is_doubled)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside any window of `REPEAT_WINDOW` words that the text holds more than once."""
        words = self._words
        ngrams = hash_ngrams(words, REPEAT_WINDOW)
        _, inverse, counts = np.unique(
            _salt_hashes_by_row(ngrams), return_inverse=True, return_counts=True
        )
        repeated_indices = np.flatnonzero(counts[inverse] > 1)
        ngram_starts = (
            repeated_indices
            + (words.offsets - ngrams.offsets)[ngrams.rows[repeated_indices]]
        )
        is_covered = np.zeros(len(words.values), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[ngram_starts + offset] = True
        return words.count(is_covered)


def _salt_hashes_by_row(hashes: RaggedArray) -> np.ndarray:
    """Salt hashes by row index so that equal values only match within the same row."""
    return hashes.values + np.repeat(splitmix64(np.arange(len(hashes))), hashes.lengths)


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a boolean mask of the texts to reject."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


# Baseline rules for any corpus: reject very short and repetitive texts.
BASE_RULES = (
    Rule("too_few_words", lambda texts: texts.n_words < 10),
    Rule(
        "repeated_passages",
        lambda texts: 100 * texts.n_repeat_words > 20 * texts.n_words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda texts: 100 * texts.n_symbols > 20 * texts.n_words),
    Rule(
        "mostly_capitals", lambda texts: 100 * texts.n_capitals > 40 * texts.word_chars
    ),
    Rule("words_too_short", lambda texts: texts.word_chars < 2 * texts.n_words),
    Rule("words_too_long", lambda texts: texts.word_chars > 20 * texts.n_words),
    Rule("repeated_lines", lambda texts: 100 * texts.n_dup_lines > 50 * texts.n_lines),
    Rule(
        "doubled_words", lambda texts: 100 * texts.n_doubled_words > 35 * texts.n_words
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost in CPU seconds per document, measured on a sample."""

    rule: Rule
    rejection: float
    cost: float

    @property
    def rank(self) -> tuple[float, float]:
        """Sort key that puts the highest rejection rate per unit cost first, breaking ties by lowest cost."""
        return (-self.rejection / max(self.cost, 1e-12), self.cost)


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order."""

    rules: tuple[Rule, ...]

    @classmethod
    def planned(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        sample_size: int = SAMPLE_SIZE,
    ) -> Self:
        """Build a cascade, ordering the rules by profiling them on at most `sample_size` documents."""
        estimates = sorted(
            estimate_rules(docs, rules, sample_size), key=lambda estimate: estimate.rank
        )
        return cls(tuple(estimate.rule for estimate in estimates))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `failed_rule`, the first rule that rejects the `text`, and `kept`, which is true if all rules pass."""
        evaluated_df = docs.withColumn(
            "failed_rule", self._failed_rule(docs.sparkSession)
        )
        return evaluated_df.withColumn("kept", F.col("failed_rule").isNull())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the documents that pass every rule, preserving the input schema."""
        return docs.where(self._failed_rule(docs.sparkSession).isNull())

    def first_failures(self, batch: pa.Array) -> pa.Array:
        """Return the name of the first rule that rejects each text, or null if all rules pass."""
        failed_rules = np.full(len(batch), None)
        indices = np.arange(len(batch))
        texts = TextBatch(batch)
        for rule in self.rules:
            is_rejected = rule.rejects(texts)
            failed_rules[indices[is_rejected]] = rule.name
            if is_rejected.all():
                break
            if is_rejected.any():
                indices = indices[~is_rejected]
                texts = texts.keep(np.flatnonzero(~is_rejected))
        return pa.array(failed_rules, pa.string())

    def _failed_rule(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self.first_failures, "string")(sanitize_text())


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[RuleEstimate]:
    """Profile each rule independently on at most `sample_size` documents, sampled by a hash of `doc_id`."""
    sample_df = bounded_sample(
        docs.select("doc_id", "text"), "doc_id", sample_size, docs.count()
    ).select(sanitize_text())
    profile_df = map_batches(
        sample_df,
        partial(_profile_rules, rules),
        "rule long, docs long, rejected long, seconds double",
    )
    per_doc_aggs = (F.sum(column) / F.sum("docs") for column in ("rejected", "seconds"))
    stats_by_rule = {
        rule_id: stats
        for rule_id, *stats in profile_df.groupBy("rule").agg(*per_doc_aggs).collect()
    }
    return [
        RuleEstimate(rule, *stats_by_rule.get(rule_id, (0.0, 0.0)))
        for rule_id, rule in enumerate(rules)
    ]


def _profile_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for rule_id, rule in enumerate(rules):
            start_time = time.process_time()
            n_rejected = int(rule.rejects(TextBatch(batch["text"])).sum())
            cpu_seconds = time.process_time() - start_time
            stats = {
                "rule": rule_id,
                "docs": len(batch),
                "rejected": n_rejected,
                "seconds": cpu_seconds,
            }
            yield pa.RecordBatch.from_pylist([stats])


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns for `text`, and `base_failed`, which is true if any of `BASE_RULES` fails."""
    fields = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    metrics = make_text_udf(
        docs.sparkSession, _compute_metrics, f"{fields}, base_failed boolean"
    )(sanitize_text())
    return docs.withColumns(
        {name: metrics[name] for name in (*QUALITY_METRICS, "base_failed")}
    )


def _compute_metrics(batch: pa.Array) -> pa.StructArray:
    texts = TextBatch(batch)
    base_failed = np.logical_or.reduce([rule.rejects(texts) for rule in BASE_RULES])
    columns = {name: getattr(texts, name) for name in QUALITY_METRICS} | {
        "base_failed": base_failed
    }
    return pa.record_batch(columns).to_struct_array()
