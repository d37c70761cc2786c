"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder), where folder holds the tables `labels`
and `benchmark`, and works on all that the stage before kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import quality_model
from paylens.llm.decontamination import find_leaks
from paylens.llm.line_dedup import drop_shared_lines
from paylens.llm.near_duplicates import near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.queries import GOOD_SCORE, training_fold
from paylens.llm.tables import keep, read_documents, text_key
from paylens.sources.tables import read_table


def _with_document(docs: DataFrame) -> DataFrame:
    """The id and text that the operators read, and all columns as one, so that
    no name of theirs clashes with a column."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _documents(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs again, some of them changed."""
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality_model.train(docs, read_table(spark, folder, "labels").where(training_fold()))
    scored = quality_model.score_documents(_with_document(docs), model)
    return _documents(scored.where(F.col("quality_score") >= GOOD_SCORE), docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier documents hold; those of which
    nothing remains go."""
    cleaned = drop_shared_lines(_with_document(docs)).where("n_dropped = 0 or length(trim(text)) > 0")
    return _documents(cleaned, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that share an id are told
    apart by their text; repeats of one row stay or go together."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id", "text_key").distinct()
    texts = _with_document(docs).withColumn("text", F.coalesce("text", F.lit("")))
    keyed = texts.withColumn("text_key", text_key())
    return _documents(keyed.join(dropped, ["doc_id", "text_key"], "left_anti"), docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each result written and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
