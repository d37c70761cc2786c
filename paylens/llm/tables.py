"""Reading the text tables, keeping intermediate results, and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import fresh_folder
from paylens.sources.tables import read_table

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows here hold whole texts or sets, so Python workers get fewer at a time than Spark's default.
BATCH_ROWS = 2000


def text_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the id and the text column, a missing text read as empty. Other
    columns, whatever their names, play no part."""
    return df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back, so
    that later steps start from files that outlive any executor. The shuffle
    files behind the result go with the write, so a job of many steps needs the
    disk of one. Python workers get at most BATCH_ROWS rows at a time."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    before = {name: spark.conf.get(name) for name in (_REMOVE_SHUFFLES, _BATCH_ROWS)}
    rows = int(before[_BATCH_ROWS])
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    spark.conf.set(_BATCH_ROWS, str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    kept = spark.read.schema(df.schema).parquet(path)
    kept.kept_at = path
    return kept


def discard(*kept: DataFrame) -> None:
    """Delete the files of results that :func:`keep` wrote and no later step reads."""
    for df in kept:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df.kept_at)
        path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def text_key(text: str = "text") -> Column:
    """Tells rows that share an id but not their text apart."""
    return F.xxhash64(F.col(text))
