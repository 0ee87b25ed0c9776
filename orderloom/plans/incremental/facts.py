"""Incremental updates to the order fact table. Only the affected month partitions are rewritten."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize, materialize_observed, union_all
from orderloom.operators.joins import (
    Lookup,
    lookup_join,
    total_bytes,
    find_unmatched_keys,
)
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.key_ranges import KeyRangeFilter
from orderloom.operators.keys import latest_per_key
from orderloom.plans.load.orders import build_facts, convert_orders
from orderloom.sources.files import COMPACT_PARQUET
from orderloom.sources.schemas import FEED_ORDER
from orderloom.sources.tables import Table

_VERSION_COLUMNS = ["order_id", *FEED_ORDER]


def mark_as_snapshot(facts: DataFrame) -> DataFrame:
    """Mark facts as coming from a full load, not from the feed."""
    return facts.withColumn("origin", F.lit("snapshot"))


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each order in the feed, excluding rows with a null order id."""
    return latest_per_key(feed.dropna(subset="order_id"), ["order_id"], FEED_ORDER)


def merge_orders(
    facts: Table, feed: DataFrame, rates: Lookup, *, reconvert: bool = False
) -> DataFrame:
    """Upsert the latest feed version of each order into the stored facts and return the full table.

    A version is applied only if it is newer than the last one applied to its order, so stale or replayed versions
    never overwrite facts or restore deleted ones. A version without a valid amount deletes the order. With
    `reconvert`, all other facts are also reconverted using `rates`.

    `origin` distinguishes feed facts from snapshot facts. The first merge into a table without that column rewrites
    all partitions to add it.

    If there are too many changed ids to broadcast, a key filter selects candidate facts. Only the candidates' ids
    are shuffled, to identify the filter's few false positives.
    """
    stored = facts.read_for_update()
    # Readers ignore this subdirectory, and a full load replaces it along with the facts.
    applied_versions = Table(facts.spark, f"{facts.path}/_applied_versions")
    new_versions, changed_ids = _get_newer_versions(
        feed.dropna(subset="order_id"), applied_versions
    )
    inserts = build_facts(new_versions.drop(*FEED_ORDER), rates).withColumn(
        "origin", F.lit("feed")
    )

    with_origin = stored if "origin" in stored.columns else mark_as_snapshot(stored)
    id_filter = None if changed_ids.fits_broadcast else KeyFilter.of(changed_ids.rows)
    candidates = (
        materialize(id_filter.candidates(with_origin), **COMPACT_PARQUET)
        if id_filter
        else with_origin
    )
    if id_filter:
        false_positives = find_unmatched_keys(candidates, changed_ids.rows, "order_id")
        get_changed = partial(
            lookup_join,
            lookup=false_positives,
            keys=["order_id"],
            how="left_anti",
            null_safe=True,
        )
        get_unchanged = partial(get_changed, how="left_semi")
    else:
        get_changed = partial(
            lookup_join, lookup=changed_ids, keys=["order_id"], how="left_semi"
        )
        get_unchanged = partial(get_changed, how="left_anti")

    if "origin" in stored.columns:
        changed_dfs = [inserts, get_changed(candidates)]
        changed_dfs += [_find_changed_conversions(stored, rates)] if reconvert else []
        months = facts.partitions_of(
            union_all(df.select("order_date") for df in changed_dfs)
        )
        affected = facts.read(months)
    else:
        months, affected = None, with_origin

    def maybe_reconvert(df: DataFrame) -> DataFrame:
        return convert_orders(df, rates) if reconvert else df

    if months != []:
        retained = id_filter.others(affected) if id_filter else get_unchanged(affected)
        if id_filter:
            false_positive_facts = get_unchanged(
                candidates
                if months is None
                else candidates.where(facts.partition_by.isin(months))
            )
            inserts = maybe_reconvert(false_positive_facts).unionByName(
                inserts, allowMissingColumns=True
            )
        facts.rewrite(
            maybe_reconvert(retained),
            months,
            inserts,
            shuffled=not rates.fits_broadcast,
        )
    # If the job fails here, the next run reapplies the same versions idempotently.
    if changed_ids.size_bytes:
        applied_versions.append(
            new_versions.select(_VERSION_COLUMNS).sortWithinPartitions("order_id")
        )
    return facts.read()


def _get_newer_versions(
    feed: DataFrame, applied_versions: Table
) -> tuple[DataFrame, Lookup]:
    """Return each order's latest feed version if newer than its `applied_versions`, plus a lookup of their ids."""
    applied = feed.select(_VERSION_COLUMNS).limit(0)
    if applied_versions.is_complete():
        id_ranges = KeyRangeFilter.of(feed.select("order_id").distinct())
        if id_ranges.lookup.fits_broadcast:
            applied = id_ranges.pick(applied_versions.read())
        else:
            applied = KeyFilter.of(feed.select("order_id")).candidates(
                applied_versions.read().where(id_ranges.cover)
            )
    combined = feed.unionByName(
        applied.withColumn("_applied", F.lit(True)), allowMissingColumns=True
    )
    new_versions = latest_per_key(
        combined, ["order_id"], [*FEED_ORDER, "_applied"]
    ).where(F.isnull("_applied"))
    size_bytes = total_bytes(new_versions.select("order_id"))
    new_versions, metrics = materialize_observed(
        new_versions.drop("_applied"), COMPACT_PARQUET, size=size_bytes
    )
    return new_versions, Lookup(new_versions.select("order_id"), metrics["size"])


def quarantine_null_key_rows(quarantine: Table, feed: DataFrame) -> None:
    """Add feed rows with a null order id to the quarantine table, skipping those already present."""
    null_key_rows = feed.where(F.col("order_id").isNull())
    if quarantine.recover():
        combined = quarantine.read().unionByName(
            null_key_rows, allowMissingColumns=True
        )
        quarantine.rewrite(combined.dropDuplicates(FEED_ORDER))
    else:
        quarantine.replace(null_key_rows)


def restate_facts(facts: Table, rates: Lookup, change_log: Table) -> DataFrame:
    """Reconvert the stored facts with new rates and return those whose rate or rate source changed.

    Changes are written to `change_log` before any fact is updated, so a failure cannot leave a change unrecorded.
    """
    change_log.replace(
        _find_changed_conversions(facts.read_for_update(), rates).select(
            "order_id",
            "order_date",
            "currency",
            F.col("old.fx_rate_source").alias("old_source"),
            F.col("old.usd_amount").alias("old_usd_amount"),
            F.col("exchange_rate").alias("new_rate"),
            F.col("usd_amount").alias("new_usd_amount"),
        )
    )
    changes = change_log.read()
    if months := facts.partitions_of(changes):
        facts.rewrite(
            convert_orders(facts.read(months), rates),
            months,
            shuffled=not rates.fits_broadcast,
        )
    return changes


def _find_changed_conversions(facts: DataFrame, rates: Lookup) -> DataFrame:
    """Return facts whose rate or rate source changes under `rates`, with the previous conversion in `old`."""
    old_conversion = F.struct("exchange_rate", "usd_amount", "fx_rate_source")
    converted = convert_orders(facts.withColumn("old", old_conversion), rates)
    return converted.where(
        F.struct("exchange_rate", "fx_rate_source")
        != F.col("old").dropFields("usd_amount")
    )
