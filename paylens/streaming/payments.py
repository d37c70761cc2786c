"""Streaming upkeep of the clean transactions, the summary and its counts.

Raw payment records and stage events arrive as streams, in landing order
and in batches of any size; events may come before or after their payment,
retries of a payment may come late, and nothing is dropped for lateness.
One Structured Streaming query reads both streams (unioned under a common
schema) and hands each micro-batch to :class:`PaymentStreamJob`, which adds
to three tables (:mod:`paylens.streaming.store`) and never rewrites what they hold:

- ``transactions``: the valid raw records. The strict cleaning rule is a total
  order, so the preferred record of an id among them is the one that cleaning the
  whole table at once keeps; invalid records go to a per-batch quarantine folder;
- ``events``: every raw event;
- ``summary``: the transaction-by-stage rows that a batch brings. Its events meet
  the records kept so far, and the records that it made the preferred ones meet all
  earlier events. So an event waits until its transaction is known, and a
  transaction's rows are written anew when a preferred retry arrives; those written
  before that batch are then left out when the table is read.

Hourly failures and stage stops are counted from the stored summary when read.

Every row is tagged with its batch and a batch has partitions of its own, so it
writes in proportion to its own rows and repeating it replaces the same files.
With the stream's checkpoint this makes every result exactly once across stops
and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paylens.functions import pct
from paylens.operators.clean import (
    clean_banks,
    clean_stage_events,
    keep_preferred,
    reject_reason,
    type_transactions,
)
from paylens.operators.funnel import stage_stop_counts
from paylens.operators.joins import small_lookups
from paylens.operators.model import join_summary
from paylens.session import small_shuffle_parts
from paylens.spec import DEFAULT_SPEC, RAW_TRANSACTION_COLUMNS, SUMMARY_COLUMNS
from paylens.streaming.store import BUCKET, BucketedStore

KIND = "__kind"
BATCH = "__batch"
EVENT_COLUMNS = ("transaction_id", "stage_id", "stage_status", "error_code", "loaded_at")

_S = T.StringType()
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "loaded_at" else _S)
     for c in RAW_TRANSACTION_COLUMNS]
    + [T.StructField(BATCH, T.LongType())]
)
EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "loaded_at" else _S) for c in EVENT_COLUMNS]
    + [T.StructField(BATCH, T.LongType())]
)
SUMMARY_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampNTZType() if c == "timestamp"
                  else T.DecimalType(12, 2) if c == "amount" else _S)
    for c in SUMMARY_COLUMNS
] + [T.StructField(BATCH, T.LongType())])

def tagged_union(
    transactions: DataFrame | None, stage_events: DataFrame | None
) -> DataFrame:
    """Both raw streams as one, under a common schema with a kind column."""
    columns = list(dict.fromkeys([*RAW_TRANSACTION_COLUMNS, *EVENT_COLUMNS]))
    parts = []
    for kind, df in (("transaction", transactions), ("event", stage_events)):
        if df is None:
            continue
        parts.append(df.select(
            F.lit(kind).alias(KIND),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(
                "timestamp_ntz" if c == "loaded_at" else "string").alias(c) for c in columns],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Lookups:
    """The static tables the summary is enriched with."""

    banks: DataFrame
    devices: DataFrame
    funnel_stages: DataFrame
    error_codes: DataFrame


class PaymentStreamJob:
    """The tables below ``root`` and the per-batch upkeep of all of them."""

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookups = lookups

        def table(name: str, schema: T.StructType) -> BucketedStore:
            return BucketedStore(spark, f"{self.root}/{name}", "transaction_id", schema,
                                 buckets=1, append_column=BATCH)

        self.transactions = table("transactions", RAW_TRANSACTION_SCHEMA)
        self.events = table("events", EVENT_SCHEMA)
        self.summary_store = table("summary", SUMMARY_SCHEMA)

    # Per-batch upkeep ------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        txns = batch.where(F.col(KIND) == "transaction").select(
            *RAW_TRANSACTION_COLUMNS, reject_reason(F.col("amount"), F.col("device_id")).alias("reject_reason"))
        (txns.where(F.col("reject_reason").isNotNull())
         .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}"))
        valid = txns.where(F.col("reject_reason").isNull()).withColumn(BATCH, number)
        self.transactions.apply(valid, batch_id)
        if self.lookups is not None:
            events = batch.where(F.col(KIND) == "event").select(*EVENT_COLUMNS)
            self.events.apply(events.withColumn(BATCH, number), batch_id)
            with small_shuffle_parts(self.spark):
                self.summary_store.apply(self._new_summary_rows(batch_id).withColumn(BATCH, number), batch_id)

    def _kept(self) -> DataFrame:
        """The preferred record of each transaction; of equal ones the first to arrive."""
        return keep_preferred(self.transactions.read().drop(BUCKET))

    def _new_summary_rows(self, batch_id: int) -> DataFrame:
        kept, events = self._kept(), self.events.read()
        rows = self._summary_of(kept, events.where(F.col(BATCH) == batch_id))
        if batch_id == 0:
            return rows
        return rows.unionByName(self._summary_of(
            kept.where(F.col(BATCH) == batch_id), events.where(F.col(BATCH) < batch_id)))

    def _summary_of(self, kept: DataFrame, events: DataFrame) -> DataFrame:
        lk = self.lookups
        return join_summary(
            type_transactions(kept, "string"), clean_stage_events(events),
            clean_banks(lk.banks), lk.devices, lk.funnel_stages, lk.error_codes,
        )

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        name: str | None = None,
    ) -> StreamingQuery:
        """Start the query over a :func:`tagged_union` stream."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if name:
            writer = writer.queryName(name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    # Results -------------------------------------------------------------

    def clean_transactions(self) -> DataFrame:
        return type_transactions(self._kept(), "string")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")

    def summary(self) -> DataFrame:
        """The stored rows, without those of records that a later batch replaced."""
        records = self.transactions.read().drop(BUCKET)
        # Only a transaction with records in several batches can have changed.
        several = records.groupBy("transaction_id").agg(F.min(BATCH).alias("first"), F.max(BATCH).alias("last")).where(
            "first < last").select("transaction_id")
        few = small_lookups({"several": several})["several"]
        if few:
            several = F.broadcast(several)
        since = keep_preferred(records.join(several, "transaction_id", "left_semi")).select(
            "transaction_id", F.col(BATCH).alias("__since"))
        rows = self.summary_store.read().join(F.broadcast(since) if few else since, "transaction_id", "left")
        return rows.where(F.col("__since").isNull() | (F.col(BATCH) >= F.col("__since"))).select(*SUMMARY_COLUMNS)

    def hourly_failures_by_bank(self) -> DataFrame:
        spec = DEFAULT_SPEC
        failed = F.coalesce(F.col(spec.status_col) == F.lit(spec.failed_value), F.lit(False))
        return (
            self.summary().where(F.col("timestamp").isNotNull())
            .groupBy("transaction_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start"),
                     "payer_bank_id")
            .agg(F.max(failed).alias("__failed"))
            .groupBy("window_start", "payer_bank_id")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("__failed").alias("failed"))
            .select("window_start", "payer_bank_id", "total", "failed",
                    pct(F.col("failed"), F.col("total")).alias("failure_pct"))
            .orderBy("window_start", "payer_bank_id")
        )

    def stage_stop_counts(self) -> DataFrame:
        return stage_stop_counts(self.summary())
