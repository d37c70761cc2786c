"""Reading the payment tables.

Each table is one Parquet dataset named after the table inside a folder
(``<folder>/<table>.parquet``). Reads are lazy: Catalyst prunes columns
and pushes filters into the Parquet scan of whatever a query touches.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.spec import SOURCE_TABLES


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


@dataclass(frozen=True)
class PaymentTables:
    """The raw source tables of one landing folder or catalog namespace."""

    transactions: DataFrame
    stage_events: DataFrame
    banks: DataFrame
    devices: DataFrame
    funnel_stages: DataFrame
    error_codes: DataFrame
    daily_bank_summary: DataFrame | None = None


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> PaymentTables:
    """Open the named tables of a folder (others stay None where optional)."""
    wanted = set(names)
    frames = {n: read_table(spark, folder, n) for n in SOURCE_TABLES if n in wanted}
    return PaymentTables(**{n: frames.get(n) for n in SOURCE_TABLES})


def tables_from_catalog(spark: SparkSession, database: str) -> PaymentTables:
    """Open the source tables stored under a catalog namespace."""
    frames = {}
    for name in SOURCE_TABLES:
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            frames[name] = spark.table(f"{database}.{name}")
        else:
            frames[name] = None
    return PaymentTables(**frames)
