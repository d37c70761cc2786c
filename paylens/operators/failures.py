"""Failure causes: categories, reasons, sectors and exposure.

Every operator takes ``transaction_summary`` rows and reduces them with
grouped aggregates (partial aggregation runs before each shuffle, so a hot
bank or reason never lands whole in one task). Windows appear only over
the small aggregated results (one row per category, reason or bank),
never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import pct
from paylens.spec import (
    CATEGORY_LABELS,
    DEEMED_APPROVED,
    DEFAULT_SPEC,
    NO_ERROR,
    SECTOR_BY_CATEGORY,
    SECTOR_BY_REASON,
    SECTOR_FOR_UNMAPPED,
    FunnelSpec,
)


def _failed(spec: FunnelSpec) -> Column:
    return F.col(spec.status_col) == F.lit(spec.failed_value)


def _whole() -> Window:
    # A window over an aggregated result of a handful of rows.
    return Window.partitionBy()


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def error_category_counts(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rows in each known error category (any status) and each category's
    share of the known-category total; the label follows the row's own key."""
    cats = list(spec.categories)
    counts = (
        summary.where(F.col("error_category").isin(cats))
        .groupBy("error_category")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    total = F.sum("failures").over(_whole())
    return counts.select(
        "error_category",
        F.try_element_at(_literal_map(CATEGORY_LABELS), F.col("error_category")).alias("label"),
        "failures",
        pct(F.col("failures"), total).alias("pct"),
    ).orderBy(F.col("failures").desc(), "error_category")


def error_reason_counts(summary: DataFrame) -> DataFrame:
    """Rows per (category, reason), leaving out rows without an error and
    reasons that map to no category or description."""
    return (
        summary.where(~F.col("error_code").eqNullSafe(F.lit(NO_ERROR)))
        .where(F.col("error_category").isNotNull() & F.col("error_description").isNotNull())
        .groupBy("error_category", "error_description")
        .agg(F.count(F.lit(1)).alias("failures"))
        .orderBy(F.col("error_category").asc(), F.col("failures").desc(),
                 F.col("error_description").asc())
    )


def failure_category_share(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, unknown: str = "Unknown"
) -> DataFrame:
    """All failed rows split by category, a missing category reported as
    ``unknown``, with shares and the running share (largest first)."""
    counts = (
        summary.where(_failed(spec))
        .groupBy(F.coalesce(F.col("error_category"), F.lit(unknown)).alias("error_category"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    order = [F.col("failures").desc(), F.col("error_category").asc()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("failures").over(_whole())
    return counts.select(
        "error_category",
        "failures",
        pct(F.col("failures"), total).alias("pct"),
        pct(F.sum("failures").over(running), total).alias("cumulative_pct"),
    ).orderBy(*order)


def top_failure_reasons(
    summary: DataFrame, k: int = 4, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """The ``k`` leading failure reasons as shares of all failed rows, ranked
    overall and within their category, with the running share."""
    counts = (
        summary.where(_failed(spec))
        .groupBy("error_description", "error_category")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    # The total counts every failed row, those without a description too.
    with_total = counts.withColumn("__all", F.sum("failures").over(_whole()))
    named = with_total.where(F.col("error_description").isNotNull())
    order = [
        F.col("failures").desc(),
        F.col("error_description").asc(),
        F.col("error_category").asc_nulls_last(),
    ]
    overall = Window.orderBy(*order)
    running = overall.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = named.select(
        "error_description",
        "error_category",
        "failures",
        pct(F.col("failures"), F.col("__all")).alias("pct"),
        pct(F.sum("failures").over(running), F.col("__all")).alias("cumulative_pct"),
        F.row_number().over(overall).alias("rank"),
        F.row_number().over(Window.partitionBy("error_category").orderBy(*order))
        .alias("category_rank"),
    )
    return ranked.where(F.col("rank") <= k).orderBy("rank")


def sector_of(
    description: Column,
    category: Column,
    by_reason: dict[str, str] = SECTOR_BY_REASON,
    by_category: dict[str, str] = SECTOR_BY_CATEGORY,
    unmapped: str | None = SECTOR_FOR_UNMAPPED,
) -> Column:
    """The improvement sector of a failure: its reason's sector if listed,
    else its category's, else (for a missing category) ``unmapped``."""
    reason = F.try_element_at(_literal_map(by_reason), description)
    cat = F.try_element_at(_literal_map(by_category), category)
    fallback = F.when(category.isNull(), F.lit(unmapped)) if unmapped else F.lit(None)
    return F.coalesce(reason, cat, fallback)


def improvement_sectors(
    summary: DataFrame,
    by_reason: dict[str, str] = SECTOR_BY_REASON,
    by_category: dict[str, str] = SECTOR_BY_CATEGORY,
    unmapped: str | None = SECTOR_FOR_UNMAPPED,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Failed rows rolled up into improvement sectors; every sector is
    listed (0 when none) and shares are of all failed rows, so sectors need
    not add up to 100."""
    sectors = list(dict.fromkeys([*by_reason.values(), *by_category.values(),
                                  *([unmapped] if unmapped else [])]))
    sector = sector_of(F.col("error_description"), F.col("error_category"),
                       by_reason, by_category, unmapped)
    agg = summary.where(_failed(spec)).agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count_if(sector == F.lit(s)).alias(f"s{i}") for i, s in enumerate(sectors)],
    )
    rows = [
        F.struct(
            F.lit(s).alias("sector"),
            F.col(f"s{i}").cast("long").alias("failures"),
            pct(F.col(f"s{i}"), F.col("__all")).alias("pct"),
        )
        for i, s in enumerate(sectors)
    ]
    return agg.select(F.inline(F.array(*rows)))


def failure_reasons_by_stage(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, unknown: str = "Unknown"
) -> DataFrame:
    """Failure reasons within each funnel stage, as counts and shares of the
    stage's failed rows; a missing reason is reported as ``unknown``."""
    counts = (
        summary.where(_failed(spec) & F.col(spec.stage_col).isin(list(spec.stage_ids)))
        .groupBy(
            spec.stage_col,
            F.coalesce(F.col("error_description"), F.lit(unknown)).alias("error_description"),
        )
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    stage_total = F.sum("failures").over(Window.partitionBy(spec.stage_col))
    return counts.select(
        spec.stage_col,
        "error_description",
        "failures",
        pct(F.col("failures"), stage_total).alias("pct"),
    ).orderBy(spec.stage_col, F.col("failures").desc(), "error_description")


def top_reason_by_bank(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each payer bank's most frequent failure reason and its share of the
    bank's failed rows; banks whose failures all lack a reason get none."""
    counts = (
        summary.where(_failed(spec) & F.col("payer_bank_name").isNotNull())
        .groupBy("payer_bank_name", "error_description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bank = Window.partitionBy("payer_bank_name")
    best = bank.orderBy(
        F.col("error_description").isNull().asc(),
        F.col("n").desc(),
        F.col("error_description").asc(),
    )
    ranked = counts.select(
        "payer_bank_name",
        "error_description",
        "n",
        F.sum("n").over(bank).alias("bank_failures"),
        F.row_number().over(best).alias("__rn"),
    ).where(F.col("__rn") == 1)
    failures = F.when(F.col("error_description").isNotNull(), F.col("n")).otherwise(F.lit(0))
    return ranked.select(
        "payer_bank_name",
        "error_description",
        failures.cast("long").alias("failures"),
        F.col("bank_failures").cast("long").alias("bank_failures"),
        pct(failures, F.col("bank_failures")).alias("pct"),
    ).orderBy("payer_bank_name")


def unmapped_error_codes(
    summary: DataFrame, error_codes: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Error codes on failed rows that give no category: rows, distinct
    transactions, and whether the code is listed in the error catalogue."""
    per_txn = (
        summary.where(_failed(spec) & F.col("error_category").isNull())
        .groupBy("error_code", spec.id_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_code = per_txn.groupBy("error_code").agg(
        F.sum("n").cast("long").alias("failures"),
        F.count(F.lit(1)).alias("transactions"),
    )
    # The catalogue is a fixed list of codes, so this join is against a
    # handful of rows; it is made distinct so a repeated code cannot fan out.
    listed = (
        error_codes.select(F.col("error_code").alias("__code"))
        .where(F.col("__code").isNotNull())
        .distinct()
        .withColumn("__listed", F.lit(True))
    )
    joined = per_code.join(listed, per_code["error_code"] == listed["__code"], "left")
    return joined.select(
        "error_code",
        "failures",
        "transactions",
        F.coalesce(F.col("__listed"), F.lit(False)).alias("in_catalogue"),
    ).orderBy(F.col("failures").desc(), F.col("error_code").asc())


def deemed_approved_exposure(
    summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, category: str = DEEMED_APPROVED
) -> DataFrame:
    """Per payer bank, transactions that failed as deemed approved (debited,
    not confirmed) and the money they hold, each transaction counted once."""
    per_txn = (
        summary.where(
            _failed(spec)
            & (F.col("error_category") == F.lit(category))
            & F.col("payer_bank_name").isNotNull()
        )
        .groupBy("payer_bank_name", spec.id_col)
        .agg(F.first("amount").alias("amount"))
    )
    return (
        per_txn.groupBy("payer_bank_name")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast("decimal(22,2)").alias("exposed_amount"),
        )
        .orderBy(F.col("exposed_amount").desc(), F.col("payer_bank_name").asc())
    )


# Entity columns of the concentration report, as (entity_type, column).
CONCENTRATION_ENTITIES = (("customer", "customer_id"), ("device", "device_id"))


def failure_concentration(
    summary: DataFrame,
    k: int = 10,
    entities: tuple[tuple[str, str], ...] = CONCENTRATION_ENTITIES,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """How concentrated failures are: for customers and for devices, the
    ``k`` with the most failed transactions (ties by id), each with its
    transactions, failed transactions and failure rate, its share of the
    failed transactions of all entities of that type, and the running share
    down the ranking. One account carrying a large share of the failures
    points at that account, not at the platform.

    A transaction fails when any of its rows is failed, and counts once per
    entity. Rows with a NULL entity id are left out. Both grouped counts
    aggregate partially before their shuffles, so a customer with a third of
    all transactions is combined in every map task. The ranking is an ordered
    limit per entity type (each task keeps its own ``k`` best), never a
    window over all entities; windows run only over the ``k`` kept rows.
    """
    failed = F.max(F.when(_failed(spec), 1).otherwise(0))
    ranked_parts = []
    for entity_type, column in entities:
        per_entity = (
            summary.where(F.col(column).isNotNull())
            .groupBy(column, spec.id_col)
            .agg(failed.alias("__f"))
            .groupBy(F.col(column).alias("entity_id"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("__f").cast("long").alias("failed"))
            .withColumn("entity_type", F.lit(entity_type))
        )
        total = per_entity.groupBy("entity_type").agg(F.sum("failed").alias("__all"))
        top = (
            per_entity.where(F.col("failed") > 0)
            .orderBy(F.col("failed").desc(), F.col("entity_id").asc())
            .limit(k)
        )
        # ``total`` is one row per entity type: a bounded broadcast.
        ranked_parts.append(top.join(F.broadcast(total), "entity_type", "inner"))
    ranked = ranked_parts[0]
    for part in ranked_parts[1:]:
        ranked = ranked.unionByName(part)
    order = Window.partitionBy("entity_type").orderBy(
        F.col("failed").desc(), F.col("entity_id").asc()
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "entity_type",
        F.row_number().over(order).alias("rank"),
        "entity_id",
        "transactions",
        "failed",
        pct(F.col("failed"), F.col("transactions")).alias("failure_pct"),
        pct(F.col("failed"), F.col("__all")).alias("failure_share_pct"),
        pct(F.sum("failed").over(running), F.col("__all")).alias("cumulative_share_pct"),
    ).orderBy("entity_type", "rank")
