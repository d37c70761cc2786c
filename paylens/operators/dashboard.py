"""The counts behind a dashboard, which add up under any filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import stage_number, stage_order_key
from paylens.spec import DEFAULT_SPEC, FunnelSpec

SEGMENTS = ("payer_bank_tier", "os", "network_type", "transaction_type")


def dashboard_extract(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per payment date, funnel stage and segment: payments that reached the stage,
    failed there and stopped there, and the amount of the failed ones.

    Every payment has one date and one value per segment (NULL is one), so it is counted
    in one row per stage and rows can be summed over any of them. Payments with equal
    stages, date and segments are combined before they are spread over the stages."""
    number = stage_number(F.col(spec.stage_col), spec.stage_ids)
    bit = F.call_function("shiftleft", F.lit(1), number - 1)
    failed = F.col(spec.status_col) == spec.failed_value
    by = ["payment_date", *SEGMENTS]
    payments = summary.groupBy(spec.id_col, F.to_date("timestamp").alias("payment_date"), *SEGMENTS, "amount").agg(
        F.bit_or(bit).alias("reached"), F.coalesce(F.bit_or(F.when(failed, bit)), F.lit(0)).alias("failed"),
        F.max(stage_order_key(F.col(spec.stage_col), spec.stage_ids)).alias("last"))
    alike = payments.groupBy(*by, "reached", "failed", "last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    none = F.lit(0).cast("long")
    stages = [
        F.struct(
            F.lit(s).alias(spec.stage_col), (F.col("reached").bitwiseAND(1 << i) != 0).alias("here"),
            F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(none).alias("failed"),
            F.when(F.col("last") == i + 1, F.col("n")).otherwise(none).alias("stopped"),
            F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("amount")).alias("failed_amount"))
        for i, s in enumerate(spec.stage_ids)]
    spread = alike.select(*by, "n", F.inline(F.array(*stages))).where("here")
    return spread.groupBy("payment_date", spec.stage_col, *SEGMENTS).agg(
        F.sum("n").alias("reached"), F.sum("failed").alias("failed"), F.sum("stopped").alias("stopped"),
        F.coalesce(F.sum("failed_amount"), F.lit(0)).cast("decimal(22,2)").alias("failed_amount"))
