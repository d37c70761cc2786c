"""Whether customers come back after a failed payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import pct, stage_number
from paylens.functions.times import micros_since_epoch
from paylens.operators.funnel import for_every_stage
from paylens.spec import DEFAULT_SPEC, FunnelSpec

DAY = 24 * 3600 * 1_000_000


def failed_payment_recovery(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per stage at which payments first failed: failed payments, those whose customer
    made another payment within the next 24 hours (returned) or a successful one
    (recovered), the recovered share and the amount of those not recovered.

    Payments without a customer or a time are left out. A customer's payments of the
    same moment are combined first, and the next payment is looked for within the same
    day and then at the start of the next one. So a task sees at most one customer's
    moments of one day, however many payments it made."""
    failed = F.col(spec.status_col) == spec.failed_value
    payments = summary.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        spec.id_col, "customer_id", "timestamp", "amount").agg(
        F.coalesce(F.max(failed), F.lit(False)).alias("failed"),
        F.min(F.when(failed, stage_number(F.col(spec.stage_col), spec.stage_ids))).alias("stage"))
    moments = payments.groupBy("customer_id", micros_since_epoch("timestamp").alias("at"), "failed", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    ).withColumn("day", F.floor(F.col("at") / DAY)).withColumn("paid_at", F.when(~F.col("failed"), F.col("at")))
    # latest first, so that "before" in this order is later in time
    later = Window.partitionBy("customer_id", "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    mornings = moments.groupBy("customer_id", (F.col("day") - 1).alias("day")).agg(
        F.min("at").alias("first_next_day"), F.min("paid_at").alias("first_paid_next_day"))
    followed = moments.select(
        "*", F.min("at").over(later).alias("next"), F.min("paid_at").over(later).alias("next_paid")
    ).where(F.col("stage").isNotNull()).join(mornings, ["customer_id", "day"], "left")
    within_a_day = {
        name: F.coalesce(F.coalesce(same_day, next_day) - F.col("at") <= DAY, F.lit(False))
        for name, same_day, next_day in (
            ("returned", F.col("next"), F.col("first_next_day")), ("recovered", F.col("next_paid"), F.col("first_paid_next_day")))}
    stage_ids = F.array(*[F.lit(s) for s in spec.stage_ids])
    report = followed.groupBy(stage_ids[F.col("stage") - 1].alias(spec.stage_col)).agg(
        F.sum("n").alias("failed"), *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(k) for k, c in within_a_day.items()],
        F.sum(F.when(~within_a_day["recovered"], F.col("amount"))).cast("decimal(22,2)").alias("lost_amount"))
    return for_every_stage(report, ["failed", "returned", "recovered", "lost_amount"], spec).select(
        spec.stage_col, "failed", "returned", "recovered", pct("recovered", "failed").alias("recovered_pct"), "lost_amount")
