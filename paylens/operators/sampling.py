"""A first look at a table: a fixed number of random rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int = 10, seed: int = 17) -> DataFrame:
    """Exactly ``n`` rows chosen at random without replacement (all rows if
    there are fewer), columns unchanged.

    Every row gets a random sort key and the ``n`` smallest are kept: Spark
    plans this as a per-task top-``n`` followed by a merge of at most
    ``n`` rows per task, so the table is never sorted or gathered whole.
    (``DataFrame.sample`` takes a fraction and cannot promise a count.)
    """
    return (
        df.withColumn("__key", F.rand(seed))
        .orderBy("__key")
        .limit(n)
        .drop("__key")
    )
