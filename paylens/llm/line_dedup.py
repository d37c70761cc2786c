"""Dropping lines that many documents share, keeping their first occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.filters import FILTER_BITS, fill_filter, may_contain
from paylens.llm.tables import keep, text_rows

MIN_CHARS = 10
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the text without blanks at its ends,
    A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _hash(key: Column) -> Column:
    """128 bits: two hashes of the key from different seeds."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """doc_id, dropped: the hashes of each document's lines that an earlier
    document holds too. Only lines that the filter suspects are shuffled."""
    keys = F.filter(
        F.transform(F.split("text", "\n"), line_key), lambda k: F.length(k) >= min_chars)
    lines = keep(
        text_rows(docs, "doc_id", "text").where("doc_id is not null")
        .select("doc_id", F.array_distinct(F.transform(keys, _hash)).alias("keys"))
        .where(F.size("keys") > 0)
        .select("doc_id", F.col("keys.a").alias("hashes"), F.col("keys.b").alias("checks")),
        "lines")
    spark = docs.sparkSession
    # lines seen twice by the filter; it has `bits` bits at any size of the corpus
    twice = spark.sparkContext.broadcast(fill_filter(lines, repeated=True, bits=bits))

    def suspect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) == 0:
                continue
            sizes = [len(h) for h in frame["hashes"]]
            hashes = np.concatenate(frame["hashes"].tolist()).astype(np.int64)
            both = may_contain(twice.value, hashes)
            yield pd.DataFrame({
                "doc_id": np.repeat(frame["doc_id"].array, sizes)[both], "a": hashes[both],
                "b": np.concatenate(frame["checks"].tolist())[both]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    suspects = keep(lines.mapInPandas(suspect, f"doc_id {kind}, a long, b long"), "suspects")
    first = keep(
        suspects.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("a", "b", "first"), "repeats")
    later = suspects.join(first, ["a", "b"]).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("a", "b")).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """All columns of docs with shared lines cut from `text`, and `n_lines`
    (before) and `n_dropped`; columns of those names are replaced.

    Lines are what \\n separates. A line of at least `min_chars` characters
    (without blanks at its ends, A-Z and a-z alike) that several documents
    hold stays only in the one of the smallest id. A missing or empty text is
    one empty line and becomes an empty text. Rows that share an id count as
    one document; rows without an id keep all their lines."""
    dropped = shared_lines(docs, min_chars, bits).select(F.col("doc_id").alias("_owner"), "dropped")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    joined = docs.drop("n_lines", "n_dropped", "dropped").join(
        dropped, F.col("doc_id") == F.col("_owner"), "left")
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(
            (F.length(line_key(x)) >= min_chars) & F.array_contains("dropped", _hash(line_key(x))),
            F.lit(False))))
    return (
        joined.withColumn("_lines", kept)
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("_lines"))
        .withColumn("text", F.array_join("_lines", "\n"))
        .drop("_lines", "_owner", "dropped"))
