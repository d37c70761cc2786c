"""Cleaning of the raw payment tables.

Two transaction cleaners exist. ``clean_transactions`` (strict) validates
amounts before choosing one record per transaction, so a valid retry copy
survives a broken one. ``clean_transactions_lenient`` chooses first and
validates afterwards, so a transaction whose preferred copy has a bad
amount disappears; it accepts any finite number as the amount.

Choosing one record per transaction uses ``row_number() == 1`` over a
window partitioned by transaction id. Spark plans this as a group limit
that also runs before the shuffle, so a transaction id with very many
copies is cut down to one row per input partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import (
    STRICT_AMOUNT_PATTERN,
    has_dup_suffix,
    is_blank,
    is_unknown_payee,
    iso_timestamp,
    lenient_amount,
    strict_amount,
    strict_timestamp,
)
from paylens.operators.joins import enrich, skew_split_join, small_lookups
from paylens.spec import (
    FAILED,
    NO_ERROR,
    RAW_TRANSACTION_COLUMNS,
    UNKNOWN_ERROR,
    UNKNOWN_PAYEE,
)

CLEAN_TRANSACTION_COLUMNS = RAW_TRANSACTION_COLUMNS[:10]


def _dtype(df: DataFrame, name: str) -> str:
    return dict(df.dtypes)[name]


def preference_order(df: DataFrame, ignore_case: bool = True) -> list[Column]:
    """Order of preference among copies of one transaction.

    A payee that names a bank first, then the smallest payee id, then the
    smallest remaining raw columns in table order; NULLs last throughout.
    Ties left after this are exact copies, so the survivor is deterministic.
    """
    payee = F.col("payee_bank_id")
    order = [
        F.when(is_unknown_payee(payee, ignore_case), 1).otherwise(0).asc(),
        payee.asc_nulls_last(),
    ]
    for name in df.columns:
        if name not in ("transaction_id", "payee_bank_id"):
            order.append(F.col(name).asc_nulls_last())
    return order


def preference_key(df: DataFrame, ignore_case: bool = True) -> Column:
    """The order of :func:`preference_order` as one struct: a smaller struct
    is a preferred copy (each column enters as (is NULL, value), so NULLs
    sort last). Lets an aggregate pick the preferred copy with ``min``."""
    payee = F.col("payee_bank_id")
    fields = [
        F.when(is_unknown_payee(payee, ignore_case), 1).otherwise(0).alias("unknown_payee"),
        payee.isNull().alias("payee_missing"),
        payee.alias("payee"),
    ]
    rest = [c for c in df.columns if c not in ("transaction_id", "payee_bank_id")]
    for i, name in enumerate(rest):
        fields += [F.col(name).isNull().alias(f"missing_{i}"), F.col(name).alias(f"value_{i}")]
    return F.struct(*fields)


def keep_preferred(df: DataFrame, ignore_case: bool = True) -> DataFrame:
    """One row per transaction_id: the most preferred copy."""
    window = Window.partitionBy("transaction_id").orderBy(*preference_order(df, ignore_case))
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def strict_validity(df: DataFrame) -> Column:
    """Device present and amount a plain decimal that fits DECIMAL(12,2)."""
    return (
        F.col("device_id").isNotNull()
        & F.col("amount").isNotNull()
        & strict_amount(F.col("amount")).isNotNull()
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Strict cleaning: validate, keep the preferred copy, then type.

    Output: the ten payment columns (no ``loaded_at``), ``timestamp`` as
    TIMESTAMP_NTZ (NULL when not ``yyyy-M-d H:m:s``), ``amount`` as
    DECIMAL(12,2), a missing payee as 'Unknown'. Also accepts its own output.
    """
    raw_cols = [c for c in RAW_TRANSACTION_COLUMNS if c in transactions.columns]
    valid = transactions.select(*raw_cols).where(strict_validity(transactions))
    kept = keep_preferred(valid, ignore_case=True)
    return type_transactions(kept, _dtype(transactions, "timestamp"))


def clean_transactions_lenient(transactions: DataFrame) -> DataFrame:
    """Lenient cleaning, in this order: parse times, drop missing devices,
    keep the preferred copy ('unknown' matched exactly), fill the payee, and
    only then drop the survivor unless its amount is a finite number.

    All eleven raw columns are kept; ``amount`` becomes an unrounded DOUBLE.
    """
    ts_type = _dtype(transactions, "timestamp")
    with_device = transactions.where(F.col("device_id").isNotNull())
    kept = keep_preferred(with_device, ignore_case=False)
    typed = kept.select(
        "transaction_id",
        iso_timestamp(F.col("timestamp"), ts_type).alias("timestamp"),
        "customer_id",
        lenient_amount(F.col("amount")).alias("amount"),
        "txn_type",
        "payer_bank_id",
        F.coalesce(F.col("payee_bank_id"), F.lit(UNKNOWN_PAYEE)).alias("payee_bank_id"),
        "device_id",
        "final_status",
        "final_stage_reached",
        "loaded_at",
    )
    return typed.where(F.col("amount").isNotNull())


def clean_banks(banks: DataFrame) -> DataFrame:
    """Drop bank master rows without an id or with a '_DUP' id (any case).

    Other rows stay exactly as given; transactions are not repointed.
    """
    bank_id = F.col("bank_id")
    return banks.where(bank_id.isNotNull() & ~has_dup_suffix(bank_id))


def repoint_merged_banks(transactions: DataFrame, variants: DataFrame) -> DataFrame:
    """Payments with the payer's and payee's id of a merged bank replaced by the bank's
    canonical id, so that reports by bank count them; all else stays as it is.

    ``variants`` lists the merged ids with their canonical ones
    (:func:`paylens.operators.quality.bank_name_variants`). An id that is listed exactly
    goes before one that differs in the letter case of its '_DUP' ending, and of several
    canonical ids the smallest counts. Canonical ids are listed as their own, so a second
    run changes nothing."""
    def same_ending(c: str) -> Column:
        return F.when(has_dup_suffix(F.col(c)), F.regexp_replace(c, "(?i)_dup$", "_DUP")).otherwise(F.col(c))

    def to_canonical(key: Column) -> DataFrame:
        return variants.groupBy(key.alias("bank_id")).agg(F.min("canonical_bank_id").alias("canonical"))

    exact, alike = to_canonical(F.col("bank_id")), to_canonical(same_ending("bank_id"))
    small = small_lookups({"exact": exact})["exact"]
    out = transactions
    for side in ("payer_bank_id", "payee_bank_id"):
        out = enrich(out, exact, side, "bank_id", {"canonical": "__exact"}, small)
        out = enrich(out.withColumn("__alike_id", same_ending(side)), alike, "__alike_id", "bank_id",
                     {"canonical": "__alike"}, small)
        out = out.withColumn(side, F.coalesce("__exact", "__alike", side)).drop("__exact", "__alike", "__alike_id")
    return out


def clean_stage_events(stage_events: DataFrame) -> DataFrame:
    """Missing or empty error codes become 'No Error', on every row."""
    code = F.col("error_code")
    return stage_events.withColumn(
        "error_code", F.when(is_blank(code), F.lit(NO_ERROR)).otherwise(code)
    )


def flag_unknown_errors(stage_events: DataFrame, failed_value: str = FAILED) -> DataFrame:
    """Failed events without an error code get 'UNKNOWN', so a missing cause
    stays visible; run before :func:`clean_stage_events`."""
    code = F.col("error_code")
    flag = (F.col("stage_status") == F.lit(failed_value)) & is_blank(code)
    return stage_events.withColumn(
        "error_code", F.when(flag, F.lit(UNKNOWN_ERROR)).otherwise(code)
    )


def reject_reason(amount: Column, device: Column) -> Column:
    """Why a raw record cannot be kept on its own, NULL when it can:
    'missing_device', 'missing_amount', 'bad_amount' (not a plain decimal)
    or 'amount_overflow' (a plain decimal that does not fit DECIMAL(12,2))."""
    text = amount.cast("string")
    return (
        F.when(device.isNull(), F.lit("missing_device"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(~text.rlike(STRICT_AMOUNT_PATTERN), F.lit("bad_amount"))
        .when(strict_amount(amount).isNull(), F.lit("amount_overflow"))
    )


def label_transactions(transactions: DataFrame) -> DataFrame:
    """Every raw record with ``reject_reason``: NULL for the one record per
    transaction that :func:`clean_transactions` keeps, otherwise the first
    rule it breaks, or 'duplicate' when a preferred record of its id was
    kept.

    The kept record of each id is the minimum of its valid records'
    preference keys, an aggregate that combines partially before the
    shuffle, so an id with very many records never sorts in one task. Each
    record then learns whether it is the kept one through a join that
    sends hot ids by broadcast. Exact repeats are told apart by a row
    number from the scan, so at most one of them is kept.
    """
    reason = reject_reason(F.col("amount"), F.col("device_id"))
    rows = transactions.withColumn("__reason", reason).withColumn(
        "__row", F.monotonically_increasing_id()
    )
    key = F.struct(preference_key(transactions).alias("p"), F.col("__row").alias("r"))
    kept = (
        rows.where(F.col("__reason").isNull())
        .groupBy("transaction_id")
        .agg(F.min(key).getField("r").alias("__kept"))
    )
    labelled = skew_split_join(rows, kept, "transaction_id", "left")
    final = F.when(F.col("__reason").isNotNull(), F.col("__reason")).when(
        F.col("__row") != F.col("__kept"), F.lit("duplicate")
    )
    return labelled.select(*transactions.columns, final.alias("reject_reason"))


def type_transactions(kept: DataFrame, timestamp_type: str = "string") -> DataFrame:
    """The strict typing of kept records: ten columns, parsed time, decimal
    amount and 'Unknown' for a missing payee."""
    return kept.select(
        "transaction_id",
        strict_timestamp(F.col("timestamp"), timestamp_type).alias("timestamp"),
        "customer_id",
        strict_amount(F.col("amount")).alias("amount"),
        "txn_type",
        "payer_bank_id",
        F.coalesce(F.col("payee_bank_id"), F.lit(UNKNOWN_PAYEE)).alias("payee_bank_id"),
        "device_id",
        "final_status",
        "final_stage_reached",
    )


def write_quarantine(transactions: DataFrame, location: str) -> DataFrame:
    """Write the accepted records (typed, as the clean transactions table)
    and the quarantined ones (raw, with their reason) below ``location``.

    The records are labelled once and stored split by outcome
    (``labelled/outcome=...``), so every raw record lands in exactly one of
    the two. The quarantine table is the quarantined part of that copy, read
    through partition pruning; the accepted part is typed into
    ``clean_transactions``. Returns the quarantine table.
    """
    labelled_path = f"{location}/labelled"
    labelled = label_transactions(transactions).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("quarantined")))
    labelled.write.mode("overwrite").partitionBy("outcome").parquet(labelled_path)
    # The schema is given because a folder without records has none.
    stored = transactions.sparkSession.read.schema(labelled.schema).parquet(labelled_path)
    accepted = stored.where(F.col("outcome") == "accepted").drop("outcome", "reject_reason")
    type_transactions(accepted, _dtype(transactions, "timestamp")).write.mode(
        "overwrite"
    ).parquet(f"{location}/clean_transactions")
    return stored.where(F.col("outcome") == "quarantined").drop("outcome")
