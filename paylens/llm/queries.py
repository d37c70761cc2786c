"""The corpus operators applied to a folder of text tables, with digests in
place of long texts. Each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import quality_model
from paylens.llm.decontamination import find_leaks
from paylens.llm.exact_substrings import remove_repeats
from paylens.llm.html_text import extract_text
from paylens.llm.language_id import identify_languages, learn_profiles
from paylens.llm.line_dedup import drop_shared_lines
from paylens.llm.near_duplicates import near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.personal_data import KINDS, find_personal_data
from paylens.llm.quality_rules import apply_quality_rules
from paylens.llm.source_divergence import source_divergence
from paylens.llm.tables import keep, read_documents
from paylens.llm.vector_codes import compress_vectors
from paylens.llm.warc import archive_pages
from paylens.sources.tables import read_table

GOOD_SCORE = 0.7


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics per document and whether the document is kept."""
    return apply_quality_rules(read_documents(spark, folder)).drop("lang", "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings that occur elsewhere."""
    cleaned = remove_repeats(read_documents(spark, folder))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, written to WARC archives and read back."""
    return archive_pages(read_table(spark, folder, "pages")).drop("html", "url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack_documents(read_documents(spark, folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark's test items, with the items."""
    return find_leaks(read_documents(spark, folder), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, folder)).drop("text_key")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without lines of earlier documents."""
    cleaned = drop_shared_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_personal_data(read_documents(spark, folder))
    counts = [
        F.size(F.array_remove(F.transform("exact", lambda s: s["kind"] == F.lit(kind)), False))
        .cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("exact"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def training_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document from a model trained on three of four
    labelled documents; held_out marks the fourth."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels").where(training_fold()))
    scored = quality_model.score_documents(docs, model)
    return scored.select(
        "doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text by profiles learnt from three of four
    documents; held_out marks the fourth."""
    docs = read_documents(spark, folder)
    found = identify_languages(docs.select("doc_id", "text"), learn_profiles(docs.where(training_fold())))
    return found.select(
        "doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code per vector, its error and the summed error of its label."""
    found = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = keep(found.codes, "codes")
    labels = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def source_word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ in their words, and by which words."""
    return source_divergence(read_documents(spark, folder))
