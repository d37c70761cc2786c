"""Failure rates by segment: bank, tier, device, type, day, stage.

The core is :func:`failure_rate`, a two-level aggregate: first one row per
(segment, transaction) carrying whether any of its rows failed, then one
row per segment. Both levels aggregate partially before their shuffle, so
a segment holding a third of all rows (one payer bank) is combined inside
every map task and only small partial rows move. Distinct counts are
exact; :func:`approx_failure_rate` trades exactness for a single pass with
HyperLogLog sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import pct, ratio_half_away, ratio_half_up, stage_number
from paylens.spec import BANK_PROCESSING_STAGE, DEFAULT_SPEC, FunnelSpec


def _failed(spec: FunnelSpec) -> Column:
    return F.col(spec.status_col) == F.lit(spec.failed_value)


def _rate(failed: str = "failed", total: str = "total") -> Column:
    # Unrounded failure ratio, used for ordering only.
    return F.col(failed) / F.col(total)


def failure_rate(
    rows: DataFrame,
    by: Sequence[str | Column],
    spec: FunnelSpec = DEFAULT_SPEC,
    where: Column | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Failure rate per segment.

    ``distinct=True`` counts transactions: ``total`` is the distinct
    transactions of the segment, ``failed`` those with any failed row.
    ``distinct=False`` counts rows instead. Segments with a NULL key part
    are left out. Output: the ``by`` columns, total, failed, failure_pct.
    """
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    if where is not None:
        rows = rows.where(where)
    grouped_keys = [k for k in keys]
    if distinct:
        per_txn = rows.groupBy(*grouped_keys, F.col(spec.id_col)).agg(
            F.max(_failed(spec).cast("int")).alias("__f")
        )
        names = [c for c in per_txn.columns if c not in (spec.id_col, "__f")]
        per_txn = per_txn.where(_all_present(names))
        out = per_txn.groupBy(*names).agg(
            F.count(F.lit(1)).alias("total"),
            F.coalesce(F.sum("__f"), F.lit(0)).cast("long").alias("failed"),
        )
    else:
        agg = rows.groupBy(*grouped_keys).agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_failed(spec)).alias("failed"),
        )
        names = [c for c in agg.columns if c not in ("total", "failed")]
        out = agg.where(_all_present(names))
    return out.select(*names, "total", "failed", pct(F.col("failed"), F.col("total"))
                      .alias("failure_pct"))


def _all_present(names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def failure_rate_by(
    summary: DataFrame,
    column: str,
    spec: FunnelSpec = DEFAULT_SPEC,
    order: str = "rate_desc",
) -> DataFrame:
    """Whole-funnel failure rate of distinct transactions per value of one
    column (exact text). ``order`` is 'rate_desc' (highest unrounded rate
    first, then key) or 'key'."""
    out = failure_rate(summary.select(spec.id_col, spec.status_col, column), [column], spec)
    if order == "rate_desc":
        return out.orderBy(_rate().desc(), F.col(column).asc())
    return out.orderBy(column)


def stage_failure_by_tier(
    summary: DataFrame, stage: str = BANK_PROCESSING_STAGE, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """At one stage, distinct failed over distinct transactions per payer tier."""
    return failure_rate(
        summary, ["payer_bank_tier"], spec, where=F.col(spec.stage_col) == F.lit(stage)
    ).orderBy("payer_bank_tier")


def stage_failure_by_bank(
    summary: DataFrame,
    stage: str = BANK_PROCESSING_STAGE,
    spec: FunnelSpec = DEFAULT_SPEC,
    bank_column: str = "payer_bank_name",
) -> DataFrame:
    """At one stage, failed rows over all rows per bank name (the payer's,
    or the payee's with ``bank_column='payee_bank_name'``), lowest rate
    first. Banks of equal name form one group."""
    return failure_rate(
        summary, [bank_column], spec,
        where=F.col(spec.stage_col) == F.lit(stage), distinct=False,
    ).orderBy(_rate().asc(), F.col(bank_column).asc())


def stage_failure_by_hour(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per funnel stage and hour of day of the payment time (0-23), distinct
    transactions with a row at that stage and those whose row there failed,
    to see whether switch and bank failures rise with load. Rows without a
    time or of no funnel stage are left out. A payment's stages become two bit masks
    first, so a task holds one small row per payment and none per stage; a busy hour
    is combined inside every map task before the shuffle."""
    number = stage_number(F.col(spec.stage_col), spec.stage_ids)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number - 1)
    masks = (
        summary.where(number.isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(spec.id_col, F.hour("timestamp").alias("payment_hour"))
        .agg(F.bit_or(bit).alias("__reached"), F.bit_or(F.when(_failed(spec), bit)).alias("__failed"))
    )
    counts = masks.groupBy("payment_hour").agg(*[
        F.count_if(F.col(f"__{mask}").bitwiseAND(F.lit(1 << i)) != 0).alias(f"{mask}_{i}")
        for i in range(len(spec.stage_ids)) for mask in ("reached", "failed")])
    stages = F.array(*[
        F.struct(F.lit(s).alias(spec.stage_col), F.col(f"reached_{i}").alias("total"), F.col(f"failed_{i}").alias("failed"))
        for i, s in enumerate(spec.stage_ids)])
    return counts.select("payment_hour", F.inline(stages)).where("total > 0").select(
        spec.stage_col, "payment_hour", "total", "failed", pct(F.col("failed"), F.col("total")).alias("failure_pct"),
    ).orderBy(spec.stage_col, "payment_hour")


# Lower edges of the amount bands, after the first.
AMOUNT_BANDS = (("under 100", None), ("100 to 500", 100), ("500 to 2000", 500), ("2000 to 10000", 2000),
                ("10000 to 50000", 10000), ("50000 and over", 50000))


def failure_by_amount_band(
    summary: DataFrame, stage: str = BANK_PROCESSING_STAGE, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Failure rate of payments by amount, over the whole funnel and at one stage, a
    row per band in ascending order. A lower edge belongs to its band."""
    band = sum((F.when(F.col("amount") >= edge, 1).otherwise(0) for _, edge in AMOUNT_BANDS[1:]), F.lit(0))
    here = F.col(spec.stage_col) == stage
    payments = summary.where(F.col("amount").isNotNull()).groupBy(spec.id_col, band.alias("number")).agg(
        F.max(F.coalesce(_failed(spec), F.lit(False))).alias("failed"), F.max(F.coalesce(here, F.lit(False))).alias("here"),
        F.max(F.coalesce(here & _failed(spec), F.lit(False))).alias("failed_here"))
    counts = payments.groupBy("number").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("failed").alias("failed"),
        F.count_if("here").alias("stage_total"), F.count_if("failed_here").alias("stage_failed"))
    bands = summary.sparkSession.createDataFrame(
        [(i, name) for i, (name, _) in enumerate(AMOUNT_BANDS)], "number int, band string")
    prefix = stage.lower()
    return bands.join(counts, "number", "left").na.fill(0).orderBy("number").select(
        "band", "total", "failed", pct("failed", "total").alias("failure_pct"),
        F.col("stage_total").alias(f"{prefix}_total"), F.col("stage_failed").alias(f"{prefix}_failed"),
        pct("stage_failed", "stage_total").alias(f"{prefix}_failure_pct"))


def worst_banks_at_stage(
    summary: DataFrame,
    stage: str = BANK_PROCESSING_STAGE,
    k: int = 5,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The ``k`` payer banks (name and tier) with the highest failed-row rate
    at one stage; a NULL tier is a value of its own."""
    agg = (
        summary.where((F.col(spec.stage_col) == F.lit(stage))
                      & F.col("payer_bank_name").isNotNull())
        .groupBy("payer_bank_name", "payer_bank_tier")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(_failed(spec)).alias("failed"))
    )
    return (
        agg.select("payer_bank_name", "payer_bank_tier", "total", "failed",
                   pct(F.col("failed"), F.col("total")).alias("failure_pct"))
        .orderBy(_rate().desc(), F.col("payer_bank_name").asc(),
                 F.col("payer_bank_tier").asc_nulls_last())
        .limit(k)
    )


def daily_failure_trend(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily distinct transactions and failure rate by calendar date of the
    payment time; rows without a time are left out."""
    return failure_rate(
        summary, [F.to_date("timestamp").alias("payment_date")], spec
    ).orderBy("payment_date")


def failure_by_os_network(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Two-way failure rate by operating system and network type."""
    return failure_rate(summary, ["os", "network_type"], spec).orderBy("os", "network_type")


def category_rate_by_os(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """For each OS, the share of all its transactions that failed with each
    error category; the denominator includes transactions that never failed."""
    cats = list(spec.categories)
    failed = _failed(spec)
    per_txn = (
        summary.where(F.col("os").isNotNull())
        .groupBy("os", spec.id_col)
        .agg(*[F.max(F.coalesce(failed & (F.col("error_category") == F.lit(c)), F.lit(False)).cast("int"))
               .alias(f"__c{i}") for i, c in enumerate(cats)])
    )
    agg = per_txn.groupBy("os").agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.sum(f"__c{i}").alias(f"__c{i}") for i in range(len(cats))],
    )
    return agg.select(
        "os",
        *[pct(F.col(f"__c{i}"), F.col("__total")).alias(f"{c.lower()}_pct")
          for i, c in enumerate(cats)],
    ).orderBy("os")


def category_mix_by_type(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Failed rows by transaction type and category; each type's shares are
    of its categorised failures (uncategorised ones are left out)."""
    cats = sorted(spec.categories)
    agg = (
        summary.where(_failed(spec) & F.col("transaction_type").isNotNull()
                      & F.col("error_category").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("__total"),
             *[F.count_if(F.col("error_category") == F.lit(c)).alias(f"__c{i}")
               for i, c in enumerate(cats)])
    )
    return agg.select(
        "transaction_type",
        *[pct(F.col(f"__c{i}"), F.col("__total")).alias(f"{c.lower()}_pct")
          for i, c in enumerate(cats)],
    ).orderBy("transaction_type")


def stage_mix_by_type(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Failed rows by transaction type and stage; each type's shares are of
    all its failed rows at known stages, uncategorised failures included."""
    stages = list(spec.stage_ids)
    agg = (
        summary.where(_failed(spec) & F.col("transaction_type").isNotNull()
                      & F.col(spec.stage_col).isin(stages))
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("__total"),
             *[F.count_if(F.col(spec.stage_col) == F.lit(s)).alias(f"__s{i}")
               for i, s in enumerate(stages)])
    )
    return agg.select(
        "transaction_type",
        *[pct(F.col(f"__s{i}"), F.col("__total")).alias(f"{s.lower()}_pct")
          for i, s in enumerate(stages)],
    ).orderBy("transaction_type")


def stage_failure_matrix_by_tier(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """For every stage and payer tier: transactions reaching the stage and
    the share that failed there; every tier present gets all stages.

    Each transaction's reached stages, and the stages where it failed, are
    folded into two bit masks by a grouped ``bit_or``. That first aggregate
    is at transaction grain, so it combines a transaction's rows inside
    each map task and shuffles one row per transaction, not one per stage.
    """
    stages = list(spec.stage_ids)
    num = stage_number(F.col(spec.stage_col), spec.stage_ids)
    bit = F.when(num.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), num - 1))
    masks = (
        summary.where(F.col("payer_bank_tier").isNotNull())
        .groupBy("payer_bank_tier", spec.id_col)
        .agg(F.bit_or(bit).alias("__reached"),
             F.bit_or(F.when(_failed(spec), bit)).alias("__failed"))
    )

    def has(mask: str, i: int) -> Column:
        return F.col(mask).bitwiseAND(F.lit(1 << i)) != 0

    agg = masks.groupBy("payer_bank_tier").agg(
        *[F.count_if(has("__reached", i)).alias(f"__r{i}") for i in range(len(stages))],
        *[F.count_if(has("__failed", i)).alias(f"__f{i}") for i in range(len(stages))],
    )
    rows = [
        F.struct(
            F.lit(s).alias("stage_id"),
            F.col("payer_bank_tier").alias("payer_bank_tier"),
            F.col(f"__r{i}").cast("long").alias("reached"),
            F.col(f"__f{i}").cast("long").alias("failed"),
            pct(F.col(f"__f{i}"), F.col(f"__r{i}")).alias("failure_pct"),
        )
        for i, s in enumerate(stages)
    ]
    return agg.select(F.inline(F.array(*rows))).orderBy("stage_id", "payer_bank_tier")


def compare_segments(rates: DataFrame) -> DataFrame:
    """Each segment's failure rate against its dimension's baseline.

    ``rates`` has dimension, segment, total, failed and is_baseline (one
    baseline row per dimension at most). Ratios come from the counts, not
    from rounded percentages: rate_ratio = r / r0 rounded half-up and
    gap_pp = 100 (r - r0) rounded half away from zero, both NULL when the
    baseline is absent or its rate is 0. The baseline is joined per
    dimension (one row each), so no row is paired with more than one.
    """
    base = rates.where(F.col("is_baseline")).select(
        F.col("dimension").alias("__dim"),
        F.col("total").alias("n0"),
        F.col("failed").alias("x0"),
    )
    joined = rates.join(F.broadcast(base), rates["dimension"] == base["__dim"], "left")
    n1, x1, n0, x0 = (F.col(c).cast("decimal(38,0)") for c in ("total", "failed", "n0", "x0"))
    usable = F.col("x0").isNotNull() & (F.col("x0") > 0) & (F.col("n0") > 0) & (F.col("total") > 0)
    return joined.select(
        "dimension",
        "segment",
        "is_baseline",
        "total",
        "failed",
        "n0",
        "x0",
        pct(F.col("failed"), F.col("total")).alias("failure_pct"),
        pct(F.col("x0"), F.col("n0")).alias("baseline_pct"),
        F.when(usable, ratio_half_up(x1 * n0, n1 * x0, 2)).alias("rate_ratio"),
        F.when(usable, ratio_half_away((x1 * n0 - x0 * n1) * 100, n1 * n0, 2)).alias("gap_pp"),
    )


@F.pandas_udf(T.DoubleType())
def _two_sided_normal_p(z):
    """2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2), evaluated per value."""
    import math

    return z.map(lambda v: None if v is None or v != v else math.erfc(abs(v) / math.sqrt(2.0)))


def two_proportion_test(compared: DataFrame) -> DataFrame:
    """Two-proportion z statistic and two-sided p-value of each non-baseline
    segment against its baseline (pooled variance). ``compared`` is the
    output of :func:`compare_segments`; results are unrounded."""
    n1, x1 = F.col("total").cast("double"), F.col("failed").cast("double")
    n0, x0 = F.col("n0").cast("double"), F.col("x0").cast("double")
    p = (x0 + x1) / (n0 + n1)
    den = F.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    valid = F.col("n0").isNotNull() & (F.col("n0") > 0) & (F.col("total") > 0) & (den > 0)
    z = F.when(valid, (x1 / n1 - x0 / n0) / den)
    rows = compared.where(~F.col("is_baseline")) if "is_baseline" in compared.columns else compared
    out = rows.select("dimension", "segment", z.alias("z"))
    return out.select("dimension", "segment", "z", _two_sided_normal_p(F.col("z")).alias("p_value"))


def approx_failure_rate(
    summary: DataFrame,
    by: str,
    spec: FunnelSpec = DEFAULT_SPEC,
    rsd: float = 0.01,
) -> DataFrame:
    """Failure rate per segment from HyperLogLog++ distinct counts, in one
    aggregation pass (no per-transaction stage). ``rsd`` is the relative
    standard deviation of each count."""
    failed_id = F.when(_failed(spec), F.col(spec.id_col))
    agg = (
        summary.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.approx_count_distinct(spec.id_col, rsd).alias("total"),
            F.approx_count_distinct(failed_id, rsd).alias("failed"),
        )
    )
    return agg.select(by, "total", "failed",
                      pct(F.col("failed"), F.col("total")).alias("failure_pct")).orderBy(by)


def approx_quantiles(
    rows: DataFrame,
    by: str,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    names: Sequence[str] = ("p50", "p90", "p99"),
) -> DataFrame:
    """Approximate quantiles of ``value`` per group (Greenwald-Khanna
    sketches merged across tasks); rank error is at most 1/accuracy of the
    group's rows. Also gives the exact row count."""
    value_type = dict(rows.dtypes)[value]
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    agg = (
        rows.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("__q"))
    )
    return agg.select(
        by,
        "transactions",
        *[F.col("__q")[i].cast(value_type).alias(n) for i, n in enumerate(names)],
    ).orderBy(by)


def dimension_rates(
    summary: DataFrame,
    dimensions: Sequence[tuple[str, str, str | None]],
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Failure rates of distinct transactions for several dimensions in one
    pass over the summary.

    ``dimensions`` lists (name, column, stage): the segment column, and a
    stage when only the rows at that stage count (None for the whole
    funnel). One row per (transaction, segment values) carries a failed
    flag for the whole funnel and, per stage named, whether the
    transaction reached it and failed there; these rows are then unfolded
    into (dimension, segment) rows and counted. Output: dimension, segment,
    total, failed; NULL segments are left out.
    """
    failed = F.col(spec.status_col) == F.lit(spec.failed_value)
    stage = F.col(spec.stage_col)
    columns = list(dict.fromkeys(col for _, col, _ in dimensions))
    stages = list(dict.fromkeys(s for _, _, s in dimensions if s is not None))
    flags = [F.max(failed.cast("int")).alias("__f")]
    for i, s in enumerate(stages):
        flags.append(F.max((stage == F.lit(s)).cast("int")).alias(f"__r{i}"))
        flags.append(F.max(((stage == F.lit(s)) & failed).cast("int")).alias(f"__f{i}"))
    per_txn = summary.groupBy(spec.id_col, *columns).agg(*flags)
    unfolded = []
    for name, col, s in dimensions:
        counted = F.lit(1) if s is None else F.col(f"__r{stages.index(s)}")
        fail = F.col("__f") if s is None else F.col(f"__f{stages.index(s)}")
        unfolded.append(F.struct(F.lit(name).alias("dimension"), F.col(col).alias("segment"),
                                 counted.alias("counted"), fail.alias("failed")))
    rows = per_txn.select(F.inline(F.array(*unfolded)))
    return (
        rows.where(F.col("segment").isNotNull() & (F.col("counted") == 1))
        .groupBy("dimension", "segment")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("failed").cast("long").alias("failed"))
    )
