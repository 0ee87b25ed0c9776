"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and each source's share of the budget becomes a sampling rate. A document is then
emitted `floor(rate)` times, plus once more if a hash of its id is below the rate's fractional part. Only one row per
source is shuffled, unless there are too many sources to broadcast. The mix is deterministic for a given seed.

A null source is treated as a separate source, and a null size counts as 0. A source with no size or weight is not
sampled. Duplicate rows are all counted and emitted; rows with the same `doc_id`, including null, share one sampling
hash. Other columns pass through, unless an added column of the same name replaces them. Empty input returns an empty
result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import as_column
from orderloom.llm.columns import join_lookup_columns, with_running_total
from orderloom.operators.frames import materialize, materialize_observed
from orderloom.operators.joins import Lookup

# A weighting adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_SAMPLING_HASH_DIGITS = 13


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get `default_weight`."""
    names = F.lit(list(weights)).cast("array<string>")
    values = F.lit(list(weights.values())).cast("array<double>")
    weight = F.coalesce(
        F.try_element_at(F.map_from_arrays(names, values), "source"),
        F.lit(default_weight),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources, "place", F.lit(1), [F.col("source").isNull(), F.col("source")]
        )
        weight = F.get(
            F.lit(list(weights)).cast("array<double>"),
            (F.col("place") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    size: Column | str,
    weighting: Weighting,
    budget: float,
    max_rate: float,
) -> Lookup:
    """Compute the `source_size`, `target` size in the mix and sampling `rate` of each `source`.

    `budget` times the total corpus size is allocated to the sources by weight. Each target is capped at `max_rate`
    times its source size. The excess is redistributed by weight, or left unused if the other sources are capped too.
    """
    totals = docs.groupBy("source").agg(
        F.coalesce(F.sum(as_column(size)), F.lit(0)).alias("source_size")
    )
    totals, metrics = materialize_observed(
        totals, size=F.coalesce(F.sum("source_size"), F.lit(0))
    )
    sources = materialize(
        weighting(totals).withColumn("ceiling", F.col("source_size") * float(max_rate))
    )
    target = F.least(
        "ceiling",
        F.col("weight") * _solve_size_per_weight(sources, budget * metrics["size"]),
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return Lookup.stored(
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the target size per unit of weight for uncapped sources by water-filling.

    Each iteration caps the sources that reach their ceiling and redistributes the remaining budget. The size per
    weight never decreases, so the loop terminates.
    """
    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * size_per_weight
        capped_size, uncapped_weight, capped_count = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or capped_count == prev_capped_count:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0.0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def with_copy_counts(docs: DataFrame, plan: Lookup, seed: int = 0) -> DataFrame:
    """Join the plan on `source` and add `copies`, the number of times each document appears in the mix."""
    with_plan = join_lookup_columns(docs, plan, {"source": F.col("source")})
    digest = F.md5(F.concat_ws(":", F.lit(seed), "doc_id"))
    hash_fraction = (
        F.conv(F.substring(digest, 1, _SAMPLING_HASH_DIGITS), 16, 10).cast("bigint")
        / 16**_SAMPLING_HASH_DIGITS
    )
    copies = F.floor("rate") + (hash_fraction < F.col("rate") % 1).cast("int")
    return with_plan.withColumn("copies", F.coalesce(copies, F.lit(0)))


def mix_corpus(docs: DataFrame, plan: Lookup, seed: int = 0) -> DataFrame:
    """Resample the documents at the rates in `plan`, preserving the input columns."""
    with_copies = with_copy_counts(
        docs.select(F.struct("*").alias("document"), "doc_id", "source"), plan, seed
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return with_copies.select("document", exploded_copies).select("document.*")
