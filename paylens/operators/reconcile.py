"""Reconciliation of computed daily counts against an independent report.

The operations side reports, per day and payer bank, how many payments it
saw and how many stopped early; several feeds may each report a share of
one (day, bank). We compute the same counts from the summary and compare
with a full outer join on (date, bank): both sides are already reduced to
one row per key, so the join moves at most days x banks rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.segments import failure_rate
from paylens.spec import DEFAULT_SPEC, FunnelSpec


# Minutes after midnight at which the operations feed closes its business
# day: payments from 23:30 on count on the next day.
FEED_DAY_CLOSE_MINUTES = 23 * 60 + 30


def business_date(ts: Column, close_minutes: int | None = None) -> Column:
    """The date a payment at ``ts`` counts on: its calendar date, or, when the
    day closes ``close_minutes`` after midnight, the next date for payments
    at or after the close."""
    if close_minutes is None:
        return F.to_date(ts)
    shift = 24 * 60 - close_minutes
    return F.to_date(ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(shift)))


def computed_daily_bank(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, close_minutes: int | None = None
) -> DataFrame:
    """Distinct and failed transactions per (payment date, payer bank id);
    the date is the business date of :func:`business_date`. Payments without
    a payer bank form a group of their own; those without a time are left out."""
    dates = business_date(F.col("timestamp"), close_minutes).alias("summary_date")
    per_txn = (
        summary.where(F.col("timestamp").isNotNull())
        .groupBy(dates, F.col("payer_bank_id").alias("bank_id"), spec.id_col)
        .agg(F.max((F.col(spec.status_col) == F.lit(spec.failed_value)).cast("int")).alias("__f"))
    )
    return per_txn.groupBy("summary_date", "bank_id").agg(
        F.count(F.lit(1)).alias("computed_total"),
        F.coalesce(F.sum("__f"), F.lit(0)).cast("long").alias("computed_failed"),
    )


def reported_daily_bank(report: DataFrame) -> DataFrame:
    """The report summed over its rows per (date, bank); resent rows count
    again, NULL failure counts are skipped (all NULL gives NULL)."""
    return report.groupBy("summary_date", "bank_id").agg(
        F.sum("total_txns").cast("long").alias("reported_total"),
        F.sum("failed_txns").cast("long").alias("reported_failed"),
    )


def reconcile_daily_bank(
    summary: DataFrame,
    report: DataFrame,
    tolerance: float = 0.01,
    spec: FunnelSpec = DEFAULT_SPEC,
    close_minutes: int | None = None,
) -> DataFrame:
    """Per (date, bank) on either side: both sides' counts, their deltas
    (computed - reported) and a status: 'only_computed', 'only_reported',
    'match' (both deltas 0), 'within_tolerance' (each |delta| at most
    ``tolerance`` x reported_total) or 'mismatch' (a NULL delta is outside
    tolerance).

    Computed counts fall on calendar dates, or, with ``close_minutes``, on
    the business dates of a report whose day closes that many minutes after
    midnight (:data:`FEED_DAY_CLOSE_MINUTES` for the operations feed), so
    payments near midnight are compared on the day the report counts them.
    """
    computed = computed_daily_bank(summary, spec, close_minutes).withColumn(
        "__computed", F.lit(True)
    )
    reported = reported_daily_bank(report).withColumn("__reported", F.lit(True))
    flagged = computed.join(reported, ["summary_date", "bank_id"], "full_outer")
    d_total = F.col("computed_total") - F.col("reported_total")
    d_failed = F.col("computed_failed") - F.col("reported_failed")
    # Exact decimal arithmetic, so a delta of exactly the tolerance passes.
    limit = F.col("reported_total") * F.lit(Decimal(str(tolerance)))
    within = (F.abs(d_total) <= limit) & (F.abs(d_failed) <= limit)
    status = (
        F.when(F.col("__reported").isNull(), F.lit("only_computed"))
        .when(F.col("__computed").isNull(), F.lit("only_reported"))
        .when((d_total == 0) & (d_failed == 0), F.lit("match"))
        .when(F.coalesce(within, F.lit(False)), F.lit("within_tolerance"))
        .otherwise(F.lit("mismatch"))
    )
    return flagged.select(
        "summary_date",
        "bank_id",
        "computed_total",
        "computed_failed",
        "reported_total",
        "reported_failed",
        d_total.alias("delta_total"),
        d_failed.alias("delta_failed"),
        status.alias("status"),
    ).orderBy("summary_date", "bank_id")
