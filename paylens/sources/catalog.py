"""Catalog tables with staged, recoverable replacement.

A table is replaced by writing the new rows to a staging table, checking
them there, and then swapping names: the staging table is renamed to its
``__checked`` name, the target to its ``__previous`` name, the checked table
takes the target's name, and the previous version is dropped. Readers
therefore see either the old or the new version, never a half-written one. The
renames are not atomic, so :func:`recover_publishes` repairs the state a stop
can leave behind; it assumes a single writer per database.

Tables are managed tables of a database created at a caller-given
location, which on a cluster must be shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

STAGING_SUFFIX = "__staging"
CHECKED_SUFFIX = "__checked"
PREVIOUS_SUFFIX = "__previous"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet, at ``location`` if given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{table}`")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")


def rename_table(spark: SparkSession, database: str, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_name(database, old)} RENAME TO {_name(database, new)}")


def write_table(
    df: DataFrame, database: str, table: str, fmt: str = "parquet"
) -> int:
    """Write ``df`` as the managed table ``database.table`` (replacing it)
    and return the rows written, counted while writing (no second scan).
    Zstandard keeps tables that are replaced whole smaller than Spark's default."""
    obs = Observation(f"rows_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format(fmt).option("compression", "zstd").saveAsTable(_name(database, table))
    return int(obs.get["rows"])


@dataclass(frozen=True)
class PublishResult:
    table: str
    rows: int


class ValidationError(RuntimeError):
    """New rows broke a rule; the published table was left unchanged."""


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    df: DataFrame,
    validate: Callable[[DataFrame], None] | None = None,
    fmt: str = "parquet",
) -> PublishResult:
    """Replace ``database.table`` with the rows of ``df`` through a staging
    copy. ``df`` may read the table it replaces: the staging table is fully
    written before the target is touched. ``validate`` sees the staged rows
    and raises to abort; the staging copy is then dropped and the target
    stays as it was. What a stopped earlier publish left is repaired first, so
    the last good version is never among what is dropped."""
    staging = table + STAGING_SUFFIX
    checked = table + CHECKED_SUFFIX
    previous = table + PREVIOUS_SUFFIX
    recover_publishes(spark, database, [table])
    rows = write_table(df, database, staging, fmt)
    if validate is not None:
        try:
            validate(spark.table(_name(database, staging)))
        except Exception:
            drop_table(spark, database, staging)
            raise
    rename_table(spark, database, staging, checked)
    if table_exists(spark, database, table):
        rename_table(spark, database, table, previous)
    rename_table(spark, database, checked, table)
    drop_table(spark, database, previous)
    return PublishResult(table, rows)


def recover_publishes(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> list[tuple[str, str]]:
    """Finish or undo publishes that a stop interrupted.

    - Target missing, checked copy present: the stop came before the last
      rename, so the checked copy is renamed into place (finish).
    - Target missing, only the previous version present: put it back (undo).
    - Staging copies were never checked and are dropped, as are leftover
      checked or previous copies next to a present target.

    Returns the actions taken as (table, action) pairs.
    """
    actions = []
    for table in tables:
        for suffix, action in ((CHECKED_SUFFIX, "finished_from_staging"),
                               (PREVIOUS_SUFFIX, "restored_previous")):
            if not table_exists(spark, database, table) and table_exists(
                    spark, database, table + suffix):
                rename_table(spark, database, table + suffix, table)
                actions.append((table, action))
        for suffix, action in ((STAGING_SUFFIX, "dropped_staging"),
                               (CHECKED_SUFFIX, "dropped_staging"),
                               (PREVIOUS_SUFFIX, "dropped_previous")):
            if table_exists(spark, database, table + suffix):
                drop_table(spark, database, table + suffix)
                actions.append((table, action))
    return actions


def stored_row_counts(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """One row per table: table_name and its stored row count."""
    parts = [
        spark.table(_name(database, t)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
