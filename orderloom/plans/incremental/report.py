"""Refresh the stored lifetime value report."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_dollars
from orderloom.operators.frames import create_small_dataframe
from orderloom.plans.value.lifetime import rank_customers_by_value
from orderloom.sources.tables import Table

_PREVIOUS_COLUMNS = {
    "previous_value_usd": "lifetime_value_usd",
    "previous_rank": "clv_rank",
}


def refresh_report(
    report_table: Table, dimension: DataFrame, facts: DataFrame
) -> DataFrame:
    """Rebuild the stored report from the current tables, retaining each customer's previous value and rank.

    Totals are recomputed rather than updated incrementally. Finding the earlier orders of a late-arriving
    customer requires a scan of the facts anyway, any change can affect every rank, and recomputing avoids
    applying a change twice.
    """
    report_table.rewrite(
        rank_customers_by_value(
            _with_previous_value_and_rank(dimension, report_table.read_for_update()),
            facts,
            list(_PREVIOUS_COLUMNS),
        )
    )
    return report_table.read()


def _with_previous_value_and_rank(
    dimension: DataFrame, previous_report: DataFrame
) -> DataFrame:
    """Add each customer's value and rank from the previous report, using null-safe matching on the id.

    A regular equi-join shares its shuffle with the join to the order totals, which a null-safe join cannot do.
    The single report row with a null id is therefore joined separately.
    """
    metrics = F.struct(*_PREVIOUS_COLUMNS.values())
    null_key_df = previous_report.where(F.isnull("customer_id")).select(
        F.col("customer_id").alias("_id"), metrics.alias("_keyless")
    )
    return (
        dimension.join(
            previous_report.select("customer_id", metrics.alias("_keyed")),
            "customer_id",
            "left",
        )
        .join(
            F.broadcast(null_key_df),
            F.col("customer_id").eqNullSafe(F.col("_id")),
            "left",
        )
        .withColumns(
            {
                name: F.coalesce("_keyed", "_keyless")[metric]
                for name, metric in _PREVIOUS_COLUMNS.items()
            }
        )
        .drop("_id", "_keyed", "_keyless")
    )


def control_totals(
    dimension: DataFrame, rates: DataFrame, facts: DataFrame, report: DataFrame
) -> DataFrame:
    """Eagerly compute a single row of counts and sums for comparing warehouse states."""
    totals = [
        dimension.agg(
            F.count("*").alias("customer_count"),
            F.count_if(F.isnull("phone")).alias("missing_phones"),
        ),
        rates.agg(F.count("*").alias("rate_count")),
        facts.agg(
            F.count("*").alias("fact_count"),
            sum_dollars("usd_amount").alias("usd_total"),
        ),
        report.agg(
            *(
                sum_dollars(name).alias(name)
                for name in ("lifetime_value_usd", "assumed_fx_value_usd")
            ),
            F.coalesce(F.sum("clv_rank"), F.lit(0)).alias("rank_total"),
        ),
    ]
    count_cols = ["customer_count", "rate_count", "fact_count"]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
    summary = unioned.agg(
        *(
            F.max(name).alias(name)
            for name in [*count_cols, *unioned.drop(*count_cols).columns]
        )
    )
    return create_small_dataframe(
        report.sparkSession, summary.collect(), summary.schema.toDDL()
    )
