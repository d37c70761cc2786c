"""Data-quality audits of the raw and derived payment tables.

Audits answer "how dirty is this table?" with one aggregation pass each:
rule counts are conditional counts in a single ``agg``, and duplicate keys
are a grouped count (partially aggregated before the shuffle). Row-level
findings (orphans, broken funnels, status mismatches) are joins and
grouped aggregates, never driver-side loops.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import has_dup_suffix, is_blank, pct, stage_number, stage_order_key
from paylens.functions.rules import strict_amount
from paylens.operators.joins import skew_split_join
from paylens.spec import (
    DEFAULT_SPEC,
    SUMMARY_KEY,
    SUMMARY_TEXT_LIMITS,
    TABLE_KEYS,
    FunnelSpec,
)


def _present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def audit_dirty_transactions(transactions: DataFrame) -> DataFrame:
    """Raw payment records with a missing device, amount or payee, or an
    amount that is not a plain decimal fitting DECIMAL(12,2); a row counts
    once in ``dirty_rows`` however many rules it breaks."""
    amount = F.col("amount")
    missing_device = F.col("device_id").isNull()
    missing_amount = amount.isNull()
    missing_payee = F.col("payee_bank_id").isNull()
    bad_amount = amount.isNotNull() & strict_amount(amount).isNull()
    return transactions.agg(
        F.count_if(missing_device | missing_amount | missing_payee | bad_amount)
        .alias("dirty_rows"),
        F.count_if(missing_device).alias("missing_device"),
        F.count_if(missing_amount).alias("missing_amount"),
        F.count_if(missing_payee).alias("missing_payee"),
        F.count_if(bad_amount).alias("bad_amount"),
    )


def duplicate_key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: key values found on more than one row, and rows beyond the
    first of each key value. Rows with a NULL key part are ignored."""
    per_key = df.where(_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.count_if(F.col("__n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def audit_duplicate_keys(transactions: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Duplicate transaction ids and (transaction, stage) event keys."""
    parts = [
        duplicate_key_counts(df, TABLE_KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in (("transactions", transactions), ("stage_events", stage_events))
    ]
    return parts[0].unionByName(parts[1])


def audit_duplicate_banks(banks: DataFrame) -> DataFrame:
    """Bank master rows whose id ends with '_DUP' in any letter case."""
    return banks.agg(F.count_if(has_dup_suffix(F.col("bank_id"))).alias("duplicate_banks"))


def audit_blank_error_codes(stage_events: DataFrame) -> DataFrame:
    """Stage events whose error code is NULL or empty, whatever the status."""
    return stage_events.agg(F.count_if(is_blank(F.col("error_code"))).alias("blank_error_codes"))


def orphan_events(stage_events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Event rows (repeats kept) whose transaction id matches no raw
    transaction. An anti join: adaptive execution splits a hot id's
    partition on the event side."""
    ids = transactions.select("transaction_id").where(F.col("transaction_id").isNotNull())
    return stage_events.join(ids, "transaction_id", "left_anti")


def bank_name_variants(banks: DataFrame) -> DataFrame:
    """Banks listed under several ids whose names differ only in letter case
    or outer white space, each with its canonical id: the smallest id not
    ending in '_DUP', or the smallest id when all do."""
    name_key = F.lower(F.regexp_replace(F.col("bank_name"), r"(?U)^\s+|\s+$", ""))
    group = Window.partitionBy("__name_key")
    keyed = banks.where(F.col("bank_id").isNotNull()).withColumn("__name_key", name_key)
    canonical = F.coalesce(
        F.min(F.when(~has_dup_suffix(F.col("bank_id")), F.col("bank_id"))).over(group),
        F.min("bank_id").over(group),
    )
    return (
        keyed.select("bank_id", "bank_name", canonical.alias("canonical_bank_id"),
                     F.count(F.lit(1)).over(group).alias("__members"))
        .where(F.col("__members") > 1)
        .drop("__members")
        .orderBy("canonical_bank_id", "bank_id")
    )


def _missing_and_duplicates(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    missing = nulls.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
            for c in df.columns
        ]))
    ).select(F.lit(name).alias("table_name"), "column_name",
             F.lit("missing").alias("check_name"), "violations")
    dups = duplicate_key_counts(df, key).select(
        F.lit(name).alias("table_name"),
        F.lit(",".join(key)).alias("column_name"),
        F.lit("duplicate_key").alias("check_name"),
        F.col("duplicate_keys").cast("long").alias("violations"),
    )
    return missing.unionByName(dups)


def audit_all_tables(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = TABLE_KEYS
) -> DataFrame:
    """Missing values per column and duplicate keys per table, zero counts
    included: one aggregation pass per table for the NULL counts and one
    grouped count for the key."""
    parts = [_missing_and_duplicates(n, tables[n], keys[n]) for n in keys if n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funnel_sequence_issues(summary: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Transactions whose stage rows break the funnel's shape, one row per
    (transaction, issue): 'gap', 'after_failure', 'multiple_failures',
    'unmapped_stage', 'repeated_stage'.

    First one row per (transaction, stage id) with its row and failure
    counts, then one row per transaction; both levels aggregate partially.
    """
    failed = F.col(spec.status_col) == F.lit(spec.failed_value)
    per_stage = summary.groupBy(spec.id_col, spec.stage_col).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if(failed).alias("__failed")
    )
    num = stage_number(F.col(spec.stage_col), spec.stage_ids)
    per_txn = per_stage.groupBy(spec.id_col).agg(
        F.max(num).alias("max_num"),
        F.count(num).alias("known_stages"),
        F.min(F.when(F.col("__failed") > 0, num)).alias("first_failed_num"),
        F.sum("__failed").alias("failed_rows"),
        F.count_if(num.isNull()).alias("unmapped"),
        F.max("__rows").alias("max_rows_per_stage"),
    )
    issues = F.array(
        F.when(F.col("known_stages") < F.col("max_num"), F.lit("gap")),
        F.when(F.col("max_num") > F.col("first_failed_num"), F.lit("after_failure")),
        F.when(F.col("failed_rows") > 1, F.lit("multiple_failures")),
        F.when(F.col("unmapped") > 0, F.lit("unmapped_stage")),
        F.when(F.col("max_rows_per_stage") > 1, F.lit("repeated_stage")),
    )
    return per_txn.select(
        spec.id_col, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def final_status_mismatch(
    clean_transactions: DataFrame, stage_events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Clean transactions whose reported final status or final stage differs
    from what their events show (last stage in funnel order; 'FAILED' if
    any event failed, else 'SUCCESS'). Transactions without events are left
    out; NULL differs from every value."""
    stage = F.col(spec.stage_col)
    order = stage_order_key(stage, spec.stage_ids)
    per_txn = stage_events.groupBy(spec.id_col).agg(
        F.max(F.struct(order.alias("o"), stage.alias("s"))).getField("s").alias("event_last_stage"),
        F.max((F.col(spec.status_col) == F.lit(spec.failed_value)).cast("int")).alias("__f"),
    )
    event_status = F.when(F.col("__f") == 1, F.lit(spec.failed_value)).otherwise(F.lit("SUCCESS"))
    joined = clean_transactions.select(
        spec.id_col, "final_status", "final_stage_reached"
    ).join(per_txn, spec.id_col, "inner")
    out = joined.select(
        spec.id_col, "final_status", "final_stage_reached",
        event_status.alias("event_status"), "event_last_stage",
    )
    return out.where(
        ~F.col("final_stage_reached").eqNullSafe(F.col("event_last_stage"))
        | ~F.col("final_status").eqNullSafe(F.col("event_status"))
    )


def summary_schema_violations(
    summary: DataFrame,
    limits: Mapping[str, int] = SUMMARY_TEXT_LIMITS,
    key: Sequence[str] = SUMMARY_KEY,
) -> DataFrame:
    """Violations of the summary's declared schema, one row per check:
    NULL key parts, duplicate keys, and text longer than its limit (in
    characters). Every check is reported, 0 when clean."""
    # One pass, so the summary is built only once. All funnel stages of a payment are counted
    # in one row, which a task combines before it moves; other stage ids have rows of their own.
    *ids, stage = key
    stages = DEFAULT_SPEC.stage_ids
    checks = {f"null:{k}": F.col(k).isNull() for k in key}
    checks |= {f"long:{c}": F.length(F.col(c)) > F.lit(n) for c, n in limits.items()}
    per_id = summary.groupBy(*ids, F.when(~F.col(stage).isin(*stages), F.col(stage)).alias("__other")).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(stage) == s).alias(f"__n_{s}") for s in stages],
        *[F.count_if(broken).alias(name) for name, broken in checks.items()])
    repeated = [F.col("__other").isNotNull() & (F.col("__n") > 1), *[F.col(f"__n_{s}") > 1 for s in stages]]
    duplicates = F.when(_present(ids), sum((r.cast("int") for r in repeated), F.lit(0)))
    counts = per_id.agg(
        F.coalesce(F.sum(duplicates), F.lit(0)).alias("duplicates"),
        *[F.coalesce(F.sum(f"`{name}`"), F.lit(0)).alias(name) for name in checks])
    found = [("key_null", k, f"null:{k}") for k in key] + [("too_long", c, f"long:{c}") for c in limits]
    found.append(("key_duplicate", ",".join(key), "duplicates"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                 F.col(f"`{name}`").cast("long").alias("violations"))
        for check, column, name in found])))


__all__ = [
    "audit_all_tables",
    "audit_blank_error_codes",
    "audit_dirty_transactions",
    "audit_duplicate_banks",
    "audit_duplicate_keys",
    "bank_name_variants",
    "duplicate_key_counts",
    "final_status_mismatch",
    "funnel_sequence_issues",
    "event_landing_lag",
    "orphan_events",
    "retry_copies_by_bank",
    "retry_copy_differences",
    "summary_schema_violations",
]


def retry_copies_by_bank(transactions: DataFrame) -> DataFrame:
    """How much the export's retry glitch affects each payer bank: raw
    records, distinct transaction ids, ids exported more than once, surplus
    records, and the share of ids that were retried. Groups are the exact
    payer_bank_id text of the records; NULL ids are left out.

    First one row per (bank, id), then one per bank; both aggregate
    partially, so a bank with a quarter of the records is combined in every
    map task before it moves.
    """
    per_id = (
        transactions.where(F.col("payer_bank_id").isNotNull())
        .groupBy("payer_bank_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    agg = per_id.groupBy("payer_bank_id").agg(
        F.sum("__n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("__n") > 1).alias("retried"),
    )
    return agg.select(
        "payer_bank_id",
        "records",
        "transactions",
        "retried",
        (F.col("records") - F.col("transactions")).alias("surplus_records"),
        pct(F.col("retried"), F.col("transactions")).alias("retry_pct"),
    ).orderBy(F.col("retried").desc(), "payer_bank_id")


# Fields of a raw payment record compared across the copies of one
# retried transaction id, in report order.
RETRY_FIELDS = (
    "timestamp", "customer_id", "amount", "txn_type", "payer_bank_id",
    "payee_bank_id", "device_id", "final_status", "final_stage_reached",
)


def retry_copy_differences(
    transactions: DataFrame, fields: Sequence[str] = RETRY_FIELDS
) -> DataFrame:
    """Which fields the export's retry glitch changes: for each field, the
    ids exported more than once (``retried_ids``), how many of them have
    copies that disagree in the field (``differing_ids``) and their share.
    Copies disagree when they do not all hold the same exact text, a NULL
    differing from any value. Records with a NULL id are left out.

    One grouped pass per id keeps, per field, the smallest and largest
    value and the count of non-null values; partial aggregation combines an
    id's copies inside each map task, so an id exported very many times
    never moves whole. A global aggregate then counts the retried ids.
    """
    per_id = (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            *[
                agg(F.col(f)).alias(f"__{name}_{i}")
                for i, f in enumerate(fields)
                for name, agg in (("lo", F.min), ("hi", F.max), ("nn", F.count))
            ],
        )
        .where(F.col("__n") > 1)
    )

    def differs(i: int) -> Column:
        lo, hi, nn = (F.col(f"__{name}_{i}") for name in ("lo", "hi", "nn"))
        return (lo != hi) | ((nn > 0) & (nn < F.col("__n")))

    counts = per_id.agg(
        F.count(F.lit(1)).alias("__retried"),
        *[F.count_if(differs(i)).alias(f"__d{i}") for i in range(len(fields))],
    )
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            F.col("__retried").alias("retried_ids"),
            F.col(f"__d{i}").alias("differing_ids"),
            pct(F.col(f"__d{i}"), F.col("__retried")).alias("differing_pct"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


# Landing-delay bands of the lag report, as (column, upper bound in seconds).
LAG_BANDS = (("within_1m", 60), ("within_1h", 3600), ("within_1d", 86400))


def event_landing_lag(
    clean_transactions: DataFrame, stage_events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC
) -> DataFrame:
    """How late stage events land after their payment, per funnel stage:
    events with a known payment time, how many landed within a minute, an
    hour and a day of it (cumulative), how many later, and the largest
    delay in seconds. Events of unknown payments or unknown stages are left
    out. This sizes how long streaming state must wait for late events."""
    # Both times carry no zone; a clock change in the session's zone must not count.
    lag = (
        (F.col("loaded_at").cast("timestamp_ntz") - F.col("timestamp").cast("timestamp_ntz"))
        .cast("interval second").cast("decimal(18,6)")
    )
    events = stage_events.select(spec.id_col, spec.stage_col, "loaded_at").where(
        F.col(spec.stage_col).isin(list(spec.stage_ids))
    )
    payments = clean_transactions.select(spec.id_col, "timestamp").where(
        F.col("timestamp").isNotNull()
    )
    # One payment may own a large share of the events; its key goes by broadcast.
    joined = skew_split_join(events, payments, spec.id_col, "inner").select(
        spec.stage_col, lag.alias("__lag")
    )
    last_bound = LAG_BANDS[-1][1]
    return joined.groupBy(spec.stage_col).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("__lag") <= bound).alias(name) for name, bound in LAG_BANDS],
        F.count_if(F.col("__lag") > last_bound).alias("later"),
        F.max(F.col("__lag")).cast("long").alias("max_lag_seconds"),
    ).orderBy(spec.stage_col)
