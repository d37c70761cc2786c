"""Exact percentiles of whole numbers from how often each value occurs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES_TOGETHER = 1024


def exact_percentiles(
    counts: DataFrame, by: Sequence[str], value: str, n: str, percents: Mapping[str, int]
) -> DataFrame:
    """Per group, for each name in ``percents`` the value at rank
    ceil(percent / 100 * total) in ascending order.

    ``counts`` has one or more rows per group and value with ``n``, how often it
    occurs; the ``by`` columns are never NULL. No group is sorted in one task:
    running totals over ranges of :data:`VALUES_TOGETHER` neighbouring values find
    the range that holds each rank, and only the values inside these are then told
    apart. Groups without a counted value are in no row.
    """
    per_value = counts.where(F.col(n) > 0).select(
        *by, F.floor(F.col(value) / VALUES_TOGETHER).alias("__range"), F.col(value).alias("__value"), F.col(n).alias("__n"))
    group = Window.partitionBy(*by)
    ranges = per_value.groupBy(*by, "__range").agg(F.sum("__n").alias("__in_range")).select(
        *by, "__range", F.sum("__in_range").over(group).alias("__total"),
        (F.sum("__in_range").over(group.orderBy("__range")) - F.col("__in_range")).alias("__before"), "__in_range")
    ranks = {name: F.call_function("div", F.col("__total") * p + 99, F.lit(100)) for name, p in percents.items()}
    holds = F.lit(False)
    for rank in ranks.values():
        holds = holds | ((F.col("__before") < rank) & (F.col("__before") + F.col("__in_range") >= rank))
    inside = per_value.join(ranges.where(holds), [*by, "__range"]).groupBy(
        *by, "__range", "__value", "__total", "__before").agg(F.sum("__n").alias("__n"))
    upto = F.col("__before") + F.sum("__n").over(Window.partitionBy(*by, "__range").orderBy("__value"))
    return inside.withColumn("__upto", upto).groupBy(*by).agg(*[
        F.min(F.when((F.col("__before") < rank) & (F.col("__upto") >= rank), F.col("__value"))).alias(name)
        for name, rank in ranks.items()])
