"""Landing-folder ingest: every CSV file of a folder becomes a table.

A table too large for one file can land as a folder ``<table>.csv`` of part
files with the same header, which are read in parallel.

Files are discovered with the ``binaryFile`` source (only paths are read,
file contents are pruned), parsed by Spark's CSV reader on the executors, and
written as managed tables named after the file stem. A file is split across tasks
unless a row of it may go over several lines (see :func:`rows_may_span_lines`). All columns are read
as text by header name; the missing-value tokens a spreadsheet-style
export uses become NULL. A file that fails to load is reported and the
rest continue.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.sources.catalog import create_database, publish_table

# Text read as a missing value, as common CSV tooling does by default: the
# empty field and these eighteen tokens.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INGEST_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.csv`` files directly inside ``folder`` (not below), and
    of the ``.csv`` folders there that hold part files."""

    def listing(path: str) -> set[str]:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "false")
            .load(path)
            .select("path")
        )
        return {r.path for r in files.collect()}

    found = listing(folder)
    try:
        found |= {posixpath.dirname(part) for part in listing(f"{folder.rstrip('/')}/*.csv/*.csv")}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return sorted(found)


def rows_may_span_lines(spark: SparkSession, path: str) -> bool:
    """False when every line of the file or folder is a row of its own, so that it
    can be read from any line on. Only fields that are quoted as a whole, with inner
    quotes doubled, or hold no single quote are trusted to end in their line; a file
    with anything else, carriage returns or lines of blanks is to be read as a whole."""
    line = F.replace(F.col("value"), F.lit('""'), F.lit("\x01"))
    # fields start and end at a comma or at the end of the line
    rest = F.regexp_replace(line, '(?<![^,])\\x01*"[^"]*"(?![^,])', "")
    unsure = (F.col("value").rlike("[\\x00\\x01\\r]|^[\\x00-\\x20]+$")
              | rest.contains('"') | rest.rlike("(?<![^,])\\x01+[^,\\x01]"))
    return not spark.read.option("lineSep", "\n").text(path).where(unsure).isEmpty()


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = True,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """One CSV file or folder of part files, header names, all columns text, missing tokens as NULL."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = list(tokens)
    return raw.select(*[
        F.when(F.col(f"`{c}`").isin(missing), F.lit(None).cast("string"))
        .otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])


def table_name_of(path: str) -> str:
    stem = posixpath.basename(path.rstrip("/"))
    return stem[: -len(".csv")] if stem.lower().endswith(".csv") else stem


def ingest_csv_dir(
    spark: SparkSession,
    folder: str,
    database: str,
    location: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load every CSV file of ``folder`` as ``database.<file stem>``,
    replacing existing tables; returns table_name, rows and status
    ('ok' or 'failed') per file. A table whose file fails keeps its rows.
    With ``multi_line`` off, line breaks are taken to end a row even within quotes."""
    create_database(spark, database, location)
    report = []
    for path in list_csv_files(spark, folder):
        name = table_name_of(path)
        try:
            whole = multi_line and rows_may_span_lines(spark, path)
            result = publish_table(spark, database, name, read_csv_text(spark, path, whole))
            report.append((name, result.rows, "ok"))
        except Exception:
            report.append((name, 0, "failed"))
    return spark.createDataFrame(report, INGEST_REPORT_SCHEMA)
