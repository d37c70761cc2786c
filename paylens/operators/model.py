"""The analysis table: ``transaction_summary`` at transaction-by-stage grain.

Every cleaned stage event is joined to its cleaned transaction (inner:
orphans and events of removed transactions drop out) and, by left joins on
exact text, to its device, stage name, error description and category, and
to the payer's and the payee's bank.

Plan shape, chosen for scale: the device and bank lookups are attached to
the transactions *before* the events join, because the events table holds
about seven rows per transaction; enriching first moves each transaction
once instead of once per stage. A payment id that dominates the events (a
monitoring payment) would send all its events to one task; its equal events are
therefore combined before they move, with a count, and counted out again after
the join. Reports on payments rather than rows go further: all events of a
payment become two small integers first, the stages it reached and failed at.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import stage_order_key
from paylens.operators.clean import clean_banks, clean_stage_events, clean_transactions
from paylens.operators.funnel import last_stage
from paylens.operators.joins import DEFAULT_BROADCAST_ROWS, enrich, small_lookups
from paylens.sources.tables import PaymentTables
from paylens.spec import DEFAULT_SPEC, SUMMARY_COLUMNS, FunnelSpec

# What a summary row can tell beyond its payment and event, and the lookup behind it.
LOOKUP_OF = {"device": "devices", "payer_bank": "banks", "payee_bank": "banks",
             "stage": "funnel_stages", "error": "error_codes"}
ATTRIBUTES = tuple(LOOKUP_OF)

# Events that are combined at a time.
_STEP = 100_000


def enrich_transactions(
    transactions: DataFrame,
    devices: DataFrame,
    banks: DataFrame,
    small: dict[str, bool] | None = None,
    attributes: Collection[str] = ATTRIBUTES,
) -> DataFrame:
    """Attach device and payer/payee bank attributes to clean transactions,
    those named in ``attributes``."""
    small = small or small_lookups({"devices": devices, "banks": banks})
    out = transactions
    if "device" in attributes:
        # A large device table is matched with the ids alone, so that the payments' other
        # columns stay where the cleaning has put them.
        part = out if small["devices"] else out.select("transaction_id", "device_id")
        found = enrich(part, devices, "device_id", "device_id",
                       {"os": "os", "network_type": "network_type"}, small["devices"])
        out = found if small["devices"] else out.join(found.drop("device_id"), "transaction_id", "left")
    for side in ("payer", "payee"):
        if f"{side}_bank" in attributes:
            out = enrich(out, banks, f"{side}_bank_id", "bank_id",
                         {"bank_name": f"{side}_bank_name", "bank_tier": f"{side}_bank_tier"},
                         small["banks"])
    return out


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of up to about ``_STEP`` rows at a time as one, with ``rows``, their number."""
    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        columns = table.column_names
        counts = table.group_by(columns, use_threads=False).aggregate([([], "count_all")])
        yield from counts.select([*columns, "count_all"]).rename_columns([*columns, "rows"]).to_batches()

    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, _STEP):
            held.append(batch.slice(start, _STEP))
            size += held[-1].num_rows
            if size >= _STEP:
                yield from counted(held)
                held, size = [], 0
    if size:
        yield from counted(held)


def weighted_events(events: DataFrame) -> DataFrame:
    """Equal events of a payment combined where they are read, with ``rows``, their
    number. No row moves for it; equal events read apart stay apart, so none stands
    for more than two steps of rows."""
    event = events.select("transaction_id", "stage_id", "stage_status", "error_code")
    return event.mapInArrow(_combined, T.StructType([*event.schema.fields, T.StructField("rows", T.LongType())]))


def _grouped_events(events: DataFrame) -> DataFrame:
    """The same by a grouping, through which a report's filters reach the scan of the
    events; in steps of rows, so that none stands for more than one step."""
    step = F.lit(_STEP).cast("long")
    grouped = events.groupBy("transaction_id", "stage_id", "stage_status", "error_code").agg(F.count(F.lit(1)).alias("rows"))
    starts = grouped.withColumn("__start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, step)))
    return starts.withColumn("rows", F.least(step, F.col("rows") - F.col("__start"))).drop("__start")


def _counted_out(weighted: DataFrame) -> DataFrame:
    """Every row as often as its column ``rows`` says."""
    times = F.array_repeat(F.lit(True), F.col("rows").cast("int"))
    return weighted.withColumn("__one", F.explode(times)).drop("rows", "__one")


def payment_stages(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per payment: ``reached`` and ``failed_at``, a bit for every funnel
    stage and a last one for all other stage ids."""
    bit = F.call_function(
        "shiftleft", F.lit(1), stage_order_key(F.col(spec.stage_col), spec.stage_ids) - 1)
    return events.groupBy(spec.id_col).agg(
        F.bit_or(bit).alias("reached"),
        F.coalesce(F.bit_or(F.when(F.col(spec.status_col) == spec.failed_value, bit)), F.lit(0)).alias("failed_at"))


def _stage_rows(payments: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """A row per payment and stage reached from :func:`payment_stages`; the stage id is
    NULL for stages outside the funnel, the status empty for anything but a failure."""
    rows = [
        F.struct(F.lit(s).cast("string").alias(spec.stage_col),
                 F.when(F.col("failed_at").bitwiseAND(1 << i) != 0, F.lit(spec.failed_value)).otherwise("").alias(spec.status_col),
                 (F.col("reached").bitwiseAND(1 << i) != 0).alias("__here"))
        for i, s in enumerate([*spec.stage_ids, None])]
    return payments.select("*", F.inline(F.array(*rows))).where("__here").drop("reached", "failed_at", "__here")


def enrich_events(
    events: DataFrame, funnel_stages: DataFrame, error_codes: DataFrame, small: dict[str, bool],
    attributes: Collection[str] = ATTRIBUTES,
) -> DataFrame:
    """Attach the stage's name and the error's description and category."""
    if "stage" in attributes:
        events = enrich(events, funnel_stages, "stage_id", "stage_id", {"stage_name": "stage_name"},
                        small["funnel_stages"])
    if "error" in attributes:
        events = enrich(
            events, error_codes, "error_code", "error_code",
            {"error_description": "error_description", "error_category": "error_category"}, small["error_codes"])
    return events


def _in_order(joined: DataFrame) -> DataFrame:
    joined = joined.withColumnRenamed("txn_type", "transaction_type")
    return joined.select(*[c for c in SUMMARY_COLUMNS if c in joined.columns])


def join_summary(
    clean_txns: DataFrame,
    clean_events: DataFrame,
    clean_bank_rows: DataFrame,
    devices: DataFrame,
    funnel_stages: DataFrame,
    error_codes: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    attributes: Collection[str] = ATTRIBUTES,
    distinct_events: bool = False,
) -> DataFrame:
    """Join already cleaned tables into the 21-column summary.

    Only the lookups behind ``attributes`` are read and joined. Reports that
    count transactions set ``distinct_events``: equal events are then one row.
    If they name neither ``stage`` nor ``error``, a stage's rows are one row
    too, which has failed if any of them has (see :func:`payment_stages`)."""
    lookups = {"devices": devices, "banks": clean_bank_rows, "funnel_stages": funnel_stages,
               "error_codes": error_codes}
    used = {LOOKUP_OF[a] for a in attributes}
    # One job sizes the lookups, each up to the bound.
    small = small_lookups({name: df for name, df in lookups.items() if name in used}, max_broadcast_rows)
    txns = enrich_transactions(clean_txns, devices, clean_bank_rows, small or {"": True}, attributes)
    events = clean_events.select("transaction_id", "stage_id", "stage_status", "error_code")
    if distinct_events and not {"stage", "error"} & set(attributes):
        return _in_order(_stage_rows(payment_stages(events).join(txns, "transaction_id")))
    if distinct_events:
        joined = events.distinct().join(txns, "transaction_id")
    else:
        whole = set(attributes) == set(ATTRIBUTES)
        weighted = weighted_events(events) if whole else _grouped_events(events)
        joined = _counted_out(weighted.join(txns, "transaction_id"))
    return _in_order(enrich_events(joined, funnel_stages, error_codes, small, attributes))


def build_summary(
    tables: PaymentTables,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    attributes: Collection[str] = ATTRIBUTES,
    distinct_events: bool = False,
) -> DataFrame:
    """Clean the raw tables and build ``transaction_summary``, or the part of
    it that a report needs (see :func:`join_summary`)."""
    return join_summary(
        clean_transactions(tables.transactions),
        clean_stage_events(tables.stage_events),
        clean_banks(tables.banks),
        tables.devices,
        tables.funnel_stages,
        tables.error_codes,
        max_broadcast_rows,
        attributes,
        distinct_events,
    )


def build_last_stage(tables: PaymentTables, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """:func:`paylens.operators.funnel.last_stage` of the summary of raw tables. Only
    the columns that differ between a payment's events are reduced; the payment's own
    columns are joined to the result."""
    banks = clean_banks(tables.banks)
    lookups = {"devices": tables.devices, "banks": banks, "funnel_stages": tables.funnel_stages,
               "error_codes": tables.error_codes}
    small = small_lookups(lookups, max_broadcast_rows)
    events = clean_stage_events(tables.stage_events).select("transaction_id", "stage_id", "stage_status", "error_code")
    last = last_stage(enrich_events(events, tables.funnel_stages, tables.error_codes, small))
    joined = last.join(
        enrich_transactions(clean_transactions(tables.transactions), tables.devices, banks, small), "transaction_id")
    return joined.withColumnRenamed("txn_type", "transaction_type").select(*SUMMARY_COLUMNS, "stage_num")
