"""The cleaning job over tables stored in a catalog database.

It audits each raw table, rewrites only the dirty ones under their own
names (through a staging copy, see :mod:`paylens.sources.catalog`), and
always rebuilds, validates and stores ``transaction_summary``. Audits are
one aggregation pass each; cleaning and the summary join form one lazy
plan per written table. A rerun on its own output finds nothing dirty,
rewrites no source table and stores the same summary, because every
cleaner accepts already typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators import clean, model, quality
from paylens.session import small_shuffle_parts
from paylens.sources.catalog import (
    ValidationError,
    publish_table,
    recover_publishes,
    stored_row_counts,
)
from paylens.sources.tables import PaymentTables, tables_from_catalog
from paylens.spec import SUMMARY_COLUMNS, SUMMARY_TEXT_LIMITS

SUMMARY_TABLE = "transaction_summary"
CLEANED_TABLES = ("transactions", "banks", "stage_events")
PUBLISHED_TABLES = (*CLEANED_TABLES, SUMMARY_TABLE)

_TEXT = T.StringType()
SUMMARY_SCHEMA = T.StructType([
    T.StructField(
        c,
        T.TimestampNTZType() if c == "timestamp"
        else T.DecimalType(12, 2) if c == "amount"
        else _TEXT,
        nullable=c not in ("transaction_id", "stage_id"),
    )
    for c in SUMMARY_COLUMNS
])

JOB_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("audit_count", T.LongType()),
    T.StructField("rewritten", T.BooleanType()),
])


def conform_summary(summary: DataFrame) -> DataFrame:
    """The summary's 21 columns cast to their declared types, in order."""
    return summary.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in SUMMARY_SCHEMA.fields])


def check_summary(summary: DataFrame) -> None:
    """Raise :class:`ValidationError` when any schema check finds a violation."""
    bad = (
        quality.summary_schema_violations(summary, SUMMARY_TEXT_LIMITS)
        .where(F.col("violations") > 0)
        .collect()
    )
    if bad:
        found = ", ".join(f"{r.check_name}({r.column_name})={r.violations}" for r in bad)
        raise ValidationError(f"transaction_summary breaks its schema: {found}")


def materialize_summary(spark: SparkSession, tables: PaymentTables, database: str) -> DataFrame:
    """Build ``transaction_summary`` from ``tables``, validate the staged rows
    and only then replace ``database.transaction_summary``. Returns one row,
    rows_written."""
    summary = conform_summary(model.build_summary(tables))
    with small_shuffle_parts(spark):
        result = publish_table(spark, database, SUMMARY_TABLE, summary, validate=check_summary)
    return spark.createDataFrame(
        [(result.rows,)], T.StructType([T.StructField("rows_written", T.LongType())])
    )


def _audits(tables: PaymentTables) -> dict[str, int]:
    dirty = quality.audit_dirty_transactions(tables.transactions).first().dirty_rows
    dups = quality.duplicate_key_counts(tables.transactions, ["transaction_id"]).first()
    return {
        "transactions": int(dirty) + int(dups.duplicate_keys),
        "banks": int(quality.audit_duplicate_banks(tables.banks).first().duplicate_banks),
        "stage_events": int(
            quality.audit_blank_error_codes(tables.stage_events).first().blank_error_codes
        ),
    }


def clean_source_tables(spark: SparkSession, database: str) -> DataFrame:
    """Audit, rewrite the dirty source tables in place, then rebuild and
    store the summary. One row per table: table_name, audit_count (rows
    written for the summary), rewritten, rows_after."""
    tables = tables_from_catalog(spark, database)
    audits = _audits(tables)
    cleaners = {
        "transactions": lambda: clean.clean_transactions(tables.transactions),
        "banks": lambda: clean.clean_banks(tables.banks),
        "stage_events": lambda: clean.clean_stage_events(tables.stage_events),
    }
    report = []
    for name in CLEANED_TABLES:
        dirty = audits[name] > 0
        if dirty:
            publish_table(spark, database, name, cleaners[name]())
        report.append((name, audits[name], dirty))
    written = materialize_summary(spark, tables_from_catalog(spark, database), database)
    report.append((SUMMARY_TABLE, int(written.first().rows_written), True))
    stats = spark.createDataFrame(report, JOB_REPORT_SCHEMA)
    after = stored_row_counts(spark, database, PUBLISHED_TABLES)
    return stats.join(after, "table_name").select(
        "table_name", "audit_count", "rewritten", F.col("rows").alias("rows_after")
    )


def resume_summary_publish(spark: SparkSession, database: str) -> DataFrame:
    """Restart after a stop: repair interrupted table swaps so every
    published table exists once, whole, under its name, then let the
    cleaning job finish. One row per published table with its stored rows."""
    recover_publishes(spark, database, PUBLISHED_TABLES)
    clean_source_tables(spark, database)
    return stored_row_counts(spark, database, PUBLISHED_TABLES)
