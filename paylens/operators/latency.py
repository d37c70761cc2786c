"""How long payments take from stage to stage, and which banks answer slowly.

Stage times come from the systems that ran the stages. They hold repeats, gaps and
clocks that are off, so a payment's time at a stage is its earliest one, and a latency
that lacks a time or is negative is left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.times import micros_between
from paylens.operators.funnel import for_every_stage
from paylens.operators.ranks import exact_percentiles
from paylens.spec import BANK_PROCESSING_STAGE, BANK_TIMEOUT_REASON, DEFAULT_SPEC, FunnelSpec

ALERT_DAYS = 7


def stage_latencies(clean_transactions: DataFrame, stage_times: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per clean payment with a stage time: its id and ``latencies``, an
    array with the whole milliseconds each stage took, NULL where unknown. The first
    stage is counted from the payment time.

    A payment's times are reduced to one row before they meet the payment."""
    known = stage_times.where(F.col(spec.stage_col).isin(list(spec.stage_ids)) & F.col("happened_at").isNotNull())
    times = known.groupBy(spec.id_col).agg(*[
        F.min(F.when(F.col(spec.stage_col) == s, F.col("happened_at").cast("timestamp_ntz"))).alias(f"at_{s}")
        for s in spec.stage_ids])
    started = ["timestamp", *[f"at_{s}" for s in spec.stage_ids]]
    taken = [micros_between(a, b) for a, b in zip(started, started[1:])]
    return clean_transactions.select(spec.id_col, "timestamp").join(times, spec.id_col).select(
        spec.id_col, F.array(*[F.when(t >= 0, F.call_function("div", t, F.lit(1000))) for t in taken]).alias("latencies"))


def _slowest(latencies: str) -> Column:
    """Index of the greatest latency, the first of equals."""
    return F.array_position(latencies, F.array_max(latencies)) - 1


def stage_latency_report(
    clean_transactions: DataFrame, stage_events: DataFrame, stage_times: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Where payments are delayed, one row per stage in order: timed latencies, their
    median, 95th and 99th percentile in milliseconds, the median of payments that
    failed there, and for how many payments the stage was the slowest."""
    failures = stage_events.where(F.col(spec.status_col) == spec.failed_value).groupBy(spec.id_col).agg(
        F.collect_set(F.when(F.col(spec.stage_col).isin(list(spec.stage_ids)), F.col(spec.stage_col))).alias("failed_at"))
    payments = stage_latencies(clean_transactions, stage_times, spec).join(failures, spec.id_col, "left").withColumn(
        "slowest", _slowest("latencies"))
    stages = [
        F.struct(F.lit(s).alias(spec.stage_col), F.col("latencies")[i].alias("ms"),
                 F.coalesce(F.array_contains("failed_at", s), F.lit(False)).alias("failed"),
                 F.coalesce(F.col("slowest") == i, F.lit(False)).alias("slowest"))
        for i, s in enumerate(spec.stage_ids)]
    counts = payments.select(F.inline(F.array(*stages))).where(F.col("ms").isNotNull()).groupBy(spec.stage_col, "ms").agg(
        F.count(F.lit(1)).alias("timed"), F.count_if("failed").alias("failed"), F.count_if("slowest").alias("slowest"))
    by = [spec.stage_col]
    totals = counts.groupBy(*by).agg(F.sum("timed").alias("timed"), F.sum("slowest").alias("slowest"))
    report = totals.join(exact_percentiles(counts, by, "ms", "timed", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}), by, "left").join(
        exact_percentiles(counts, by, "ms", "failed", {"failed_p50_ms": 50}), by, "left")
    return for_every_stage(report, ["timed", "slowest"], spec).select(
        *by, "timed", "p50_ms", "p95_ms", "p99_ms", "failed_p50_ms", "slowest")


def bank_response_watch(
    summary: DataFrame, latencies: DataFrame, stage: str = BANK_PROCESSING_STAGE, reason: str = BANK_TIMEOUT_REASON,
    days: int = ALERT_DAYS, spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per payer bank and day: payments that reached ``stage``, the 95th percentile of
    their latency there, payments that failed for ``reason``, these summed over the
    last ``days`` calendar days, and whether to raise an alert: timeouts today, and
    more than one in these days.

    ``latencies`` comes from :func:`stage_latencies`. Rows without a bank name or a
    payment time are left out; days without payments count as none."""
    by = ["payer_bank_name", "payment_date"]
    timed_out = (F.col(spec.status_col) == spec.failed_value) & (F.col("error_description") == reason)
    payments = summary.where(
        (F.col(spec.stage_col) == stage) & F.col("payer_bank_name").isNotNull() & F.col("timestamp").isNotNull()
    ).groupBy(spec.id_col, "payer_bank_name", F.to_date("timestamp").alias("payment_date")).agg(
        F.max(F.coalesce(timed_out, F.lit(False)).cast("int")).alias("timeout"))
    counts = payments.join(
        latencies.select(spec.id_col, F.col("latencies")[spec.stage_ids.index(stage)].alias("ms")), spec.id_col, "left"
    ).groupBy(*by, "ms").agg(F.count(F.lit(1)).alias("payments"), F.sum("timeout").alias("timeouts"))
    totals = counts.groupBy(*by).agg(F.sum("payments").alias("payments"), F.sum("timeouts").alias("timeouts"))
    slow = exact_percentiles(counts.where(F.col("ms").isNotNull()), by, "ms", "payments", {"p95_ms": 95})
    # one row per day and bank
    recent = Window.partitionBy("payer_bank_name").orderBy(F.unix_date("payment_date")).rangeBetween(1 - days, 0)
    return totals.join(slow, by, "left").withColumn("timeouts_7d", F.sum("timeouts").over(recent)).select(
        *by, "payments", "p95_ms", "timeouts", "timeouts_7d",
        ((F.col("timeouts") > 0) & (F.col("timeouts_7d") > 1)).alias("alert"))
