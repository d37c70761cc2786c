"""Funnel operators: where payments stop and how many reach each stage.

A transaction's *last stage* is the stage of its last row in funnel order
(stage number, unknown stage ids after the last stage, then stage id).
Everything here reduces rows per transaction with grouped aggregates,
which Spark combines partially before the shuffle, so a transaction with
very many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import pct, stage_number, stage_order_key
from paylens.spec import DEFAULT_SPEC, FunnelSpec


def _rows_from_columns(agg: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one aggregated row into several rows (fixed, ordered list)."""
    return agg.select(F.inline(F.array(*rows)))


def for_every_stage(rows: DataFrame, counts: Sequence[str], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per funnel stage in order; a stage without a row has 0 in the
    columns ``counts`` and NULL in all others."""
    stages = rows.sparkSession.createDataFrame(
        list(enumerate(spec.stage_ids)), f"__position int, {spec.stage_col} string")
    return (
        stages.join(rows, spec.stage_col, "left").orderBy("__position")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(rows.schema[c].dataType) for c in counts})
        .drop("__position"))


def last_stage_positions(rows: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per transaction, the funnel position of its last row.

    ``last_pos`` is 1..n for a known stage, n + 1 when the last row has a
    stage id outside the funnel.
    """
    order = stage_order_key(F.col(spec.stage_col), spec.stage_ids)
    return rows.groupBy(spec.id_col).agg(F.max(order).alias("last_pos"))


def stage_stop_counts(rows: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Transactions by last stage reached: one row per funnel stage, in order,
    zero-filled; transactions that end on an unknown stage are in no row."""
    positions = last_stage_positions(rows, spec).groupBy("last_pos").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    return stage_stop_counts_from_positions(positions, spec)


def stage_stop_counts_from_positions(
    positions: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """The seven-row stop table from (last_pos, transactions) counts."""
    counts = positions.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("last_pos") == i + 1, F.col("transactions"))),
                       F.lit(0)).alias(f"n{i + 1}")
            for i in range(len(spec.stage_ids))
        ]
    )
    rows_out = [
        F.struct(
            F.lit(sid).alias("stage_id"),
            F.lit(label).alias("stage_label"),
            F.col(f"n{i + 1}").cast("long").alias("transactions"),
        )
        for i, (sid, label) in enumerate(zip(spec.stage_ids, spec.stage_labels))
    ]
    return _rows_from_columns(counts, rows_out)


def funnel_outcome(rows: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Completed (last stage is the final stage) against dropped, largest first.

    Statuses play no part: a failure recorded at the final stage counts as
    completed, and a transaction ending on an unknown stage as dropped.
    """
    n = len(spec.stage_ids)
    pos = last_stage_positions(rows, spec)
    outcome = F.when(F.col("last_pos") == n, F.lit(f"Completed ({spec.last_stage})")).otherwise(
        F.lit(f"Dropped Before {spec.last_stage}")
    )
    return (
        pos.groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("transactions").desc(), F.col("outcome").asc())
    )


def stage_dropoff_share(stop_counts: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each stage's stops as a share of all transactions and of all drop-offs.

    Input is :func:`stage_stop_counts` (one row per stage). Drop-off columns
    (share, rank, running share) are NULL for the final stage. Running
    shares come from counts, never from rounded shares.
    """
    last = spec.last_stage
    by_stage = {sid: F.first(F.when(F.col("stage_id") == sid, F.col("transactions")), True)
                for sid in spec.stage_ids}
    wide = stop_counts.agg(*[c.alias(sid) for sid, c in by_stage.items()])
    drops = [sid for sid in spec.stage_ids if sid != last]
    total = sum((F.col(s) for s in spec.stage_ids), F.lit(0))
    drop_total = sum((F.col(s) for s in drops), F.lit(0))

    def rank_of(sid: str) -> Column:
        # Stages with more stops rank first; ties go to the smaller stage id.
        ahead = [
            F.when((F.col(o) > F.col(sid)) | ((F.col(o) == F.col(sid)) & F.lit(o < sid)), 1)
            .otherwise(0)
            for o in drops
            if o != sid
        ]
        return (sum(ahead, F.lit(0)) + 1).cast("int")

    def cumulative_of(sid: str) -> Column:
        upto = [
            F.when((F.col(o) > F.col(sid)) | ((F.col(o) == F.col(sid)) & F.lit(o <= sid)),
                   F.col(o)).otherwise(0)
            for o in drops
        ]
        return pct(sum(upto, F.lit(0)), drop_total)

    rows_out = []
    for sid in spec.stage_ids:
        is_drop = sid != last
        rows_out.append(
            F.struct(
                F.lit(sid).alias("stage_id"),
                F.col(sid).cast("long").alias("stopped"),
                pct(F.col(sid), total).alias("pct_of_total"),
                (pct(F.col(sid), drop_total) if is_drop else F.lit(None).cast("double"))
                .alias("pct_of_drops"),
                (rank_of(sid) if is_drop else F.lit(None).cast("int")).alias("drop_rank"),
                (cumulative_of(sid) if is_drop else F.lit(None).cast("double"))
                .alias("cumulative_pct"),
            )
        )
    return _rows_from_columns(wide, rows_out)


def stage_conversion(rows: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Transactions reaching each stage, and conversion from the previous and
    from the first stage.

    Each transaction's reached stages are folded into a bit mask by a
    grouped ``bit_or``; one global aggregate then counts every stage.
    """
    num = stage_number(F.col(spec.stage_col), spec.stage_ids)
    bit = F.when(num.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), num - 1))
    masks = rows.groupBy(spec.id_col).agg(F.bit_or(bit).alias("mask"))
    k = len(spec.stage_ids)
    reached = masks.agg(
        *[
            F.count_if(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0).alias(f"r{i + 1}")
            for i in range(k)
        ]
    )
    rows_out = []
    for i, sid in enumerate(spec.stage_ids):
        r = F.col(f"r{i + 1}")
        step = pct(r, F.col(f"r{i}")) if i > 0 else F.lit(None).cast("double")
        rows_out.append(
            F.struct(
                F.lit(sid).alias("stage_id"),
                r.cast("long").alias("reached"),
                step.alias("step_pct"),
                pct(r, F.col("r1")).alias("overall_pct"),
            )
        )
    return _rows_from_columns(reached, rows_out)


def last_stage(rows: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per transaction holding, for every column, its last non-null
    value in funnel order (so a category can come from an earlier stage than
    the stage id). Rows tied in order give the greatest value. Adds
    ``stage_num``, the funnel position of the resulting stage id.
    """
    # The order key is computed once per row, not once per column.
    keyed = rows.withColumn("__o", stage_order_key(F.col(spec.stage_col), spec.stage_ids))
    stage = F.col(spec.stage_col)
    others = [c for c in rows.columns if c != spec.id_col]
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("__o").alias("o"), stage.alias("s"),
                                                    F.col(c).alias("v"))))
        .getField("v").alias(c)
        for c in others
    ]
    out = keyed.groupBy(spec.id_col).agg(*aggs)
    return out.select(
        *rows.columns, stage_number(F.col(spec.stage_col), spec.stage_ids).alias("stage_num")
    )
