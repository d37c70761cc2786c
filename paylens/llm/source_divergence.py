"""How far the sources of each language differ in the words they use.

Only digests of terms are shuffled and counted. A term's text stays in the table that
the first pass writes, and is read again for frequent terms alone: their smallest and
largest text per digest show where different terms share one, which are then counted
apart, and name the terms of the report."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.tables import keep
from paylens.operators.joins import broadcast_if_small

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
_BYTES_AT_ONCE = 1 << 24
_CELLS_AT_ONCE = 1 << 18
_MAX_BROADCAST = 1_000_000

# Terms are runs of ASCII letters and of all characters beyond ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, A-Z in lower case, and the text each is from."""
    texts, (nothing, newline) = texts.cast(pa.large_string()), (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    ended = pc.binary_join_element_wise(texts, nothing, newline)  # no term reaches into the next text
    begins = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", dtype=np.uint8)[begins[0] : begins[-1]]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = _IN_TERM[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data[inside[1:]]]))
    return terms, np.searchsorted(begins - begins[0], starts, side="right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows with about _BYTES_AT_ONCE bytes of text together, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // _BYTES_AT_ONCE)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs: how often and in how many documents a term occurs
    in a batch of each group; a group has several such rows for a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                terms, owner = split_terms(part["text"])
                found = terms.dictionary_encode()
                size = max(1, len(found.dictionary))
                cells, n = np.unique(owner * size + found.indices.to_numpy(), return_counts=True)
                cells, inverse = np.unique(group[cells // size] * size + cells % size, return_inverse=True)
                lang, source = np.divmod(cells // size, len(sources.dictionary))
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                    found.dictionary.take(pa.array(cells % size)).cast(pa.string()),
                    pa.array(np.bincount(inverse, n, len(cells)).astype(np.int64)),
                    pa.array(np.bincount(inverse, minlength=len(cells)))], ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def _share(n: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of n occurrences in billionths, rounded down, and 1."""
    large = "decimal(38,0)"
    count = F.coalesce(F.col(n) if isinstance(n, str) else n, F.lit(0)).cast(large) + SMOOTHING
    whole = F.col(total).cast(large) + F.col(terms).cast(large) * SMOOTHING
    return F.call_function("div", count.cast("decimal(27,0)") * F.lit(SCALE).cast("decimal(10,0)"), whole) + 1


def _kept_terms(counts: DataFrame, digest: Callable[[Column], Column], min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The terms in at least `min_documents` documents of a language: (lang, digest,
    apart, term, total), and their counts by source (lang, source, digest, apart, n).
    `apart` is a term's text where others of its language share its digest, else ''."""
    key = ["lang", "digest", "apart"]
    hashed = counts.withColumn("digest", digest(F.col("term")))
    frequent = keep(hashed.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_documents).select("lang", "digest"), "frequent")
    names = keep(hashed.select("lang", "digest", "term").join(
        broadcast_if_small(frequent, _MAX_BROADCAST), ["lang", "digest"]).distinct().groupBy("lang", "digest").agg(
        F.min("term").alias("low"), F.max("term").alias("high")), "names")
    shared = names.select("lang", "digest", (F.col("low") != F.col("high")).alias("shared"))
    cells = keep(
        hashed.join(broadcast_if_small(shared, _MAX_BROADCAST), ["lang", "digest"])
        .withColumn("apart", F.when(F.col("shared"), F.col("term")).otherwise(""))
        .groupBy("lang", "source", "digest", "apart").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "cells")
    kept = cells.groupBy(*key).agg(F.sum("docs").alias("docs"), F.sum("n").alias("total")).where(
        F.col("docs") >= min_documents)
    kept = keep(kept.join(names, ["lang", "digest"]).select(
        *key, F.when(F.col("apart") != "", F.col("apart")).otherwise(F.col("low")).alias("term"), "total"), "kept")
    return kept, cells.join(kept.select(key), key, "left_semi").drop("docs")


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, a, b (a < b, places of sources) and value: the absolute differences of two
    sources' shares, summed over all kept terms. Each batch of terms is one matrix of
    terms and sources."""
    # one number per source; the report holds the square of them
    absent: dict[str, np.ndarray] = {}
    for row in groups.groupBy("lang").agg(
            F.array_sort(F.collect_list(F.struct("place", "absent"))).alias("cells")).collect():
        absent[row.lang] = np.array([c.absent for c in row.cells], dtype=np.int64)
    shared = groups.sparkSession.sparkContext.broadcast(absent)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                base = shared.value[lang]
                step = max(1, _CELLS_AT_ONCE // len(base))
                total = np.zeros((len(base), len(base)), dtype=np.int64)
                for start in range(0, len(own), step):
                    places, values = own["places"].iloc[start : start + step], own["shares"].iloc[start : start + step]
                    matrix = np.tile(base[:, None], len(places))
                    term = np.repeat(np.arange(len(places)), [len(p) for p in places])
                    matrix[np.concatenate(places.tolist()), term] = np.concatenate(values.tolist())
                    for a in range(len(base) - 1):
                        total[a, a + 1 :] += np.abs(matrix[a + 1 :] - matrix[a]).sum(axis=1)
                a, b = np.triu_indices(len(base), 1)
                yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total[a, b]})

    # a row per term, with at most one entry per source
    terms = shares.groupBy("lang", "digest", "apart").agg(
        F.collect_list(F.struct("place", "share")).alias("cells")).select(
        "lang", F.col("cells.place").alias("places"), F.col("cells.share").alias("shares"))
    return terms.mapInPandas(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """lang, source, part, item, value and rank for every group of documents with the
    same lang and source; missing ones and missing texts are empty.

    Terms are runs of letters, all characters beyond ASCII counting as such, with A-Z in
    lower case. Of each language those in at least `min_documents` documents count. A
    share is one more than a term's part of all occurrences in billionths, rounded down,
    with 5 more occurrences for every term. Part `pair` holds the language's other
    sources with the summed differences of shares, part `term` the `top_terms` terms that
    the group uses most above the language's share. Ranks go by falling value, then item.
    Repeated rows are documents of their own; a group without terms is still compared."""
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept, cells = _kept_terms(keep(term_counts(docs), "terms"), digest, min_documents)
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("all"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = docs.groupBy("lang", "source").agg(F.lit(1).alias("one")).join(languages, "lang", "left").join(
        sizes, ["lang", "source"], "left").na.fill(0, ["terms", "all", "size"])
    groups = groups.select(
        "lang", "source", "terms", "all", "size",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),
        F.when(F.col("terms") > 0, _share(F.lit(0), "size", "terms")).otherwise(0).alias("absent"))
    groups = keep(groups, "groups")
    shares = keep(cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "apart", "place", _share("n", "size", "terms").alias("share")), "shares")

    distances = _distances(shares, groups)
    both = distances.unionByName(distances.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    one = groups.select("lang", "source", F.col("place").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))

    common = kept.join(languages, "lang").select("lang", "digest", "apart", "term", _share("total", "all", "terms").alias("common"))
    above = shares.join(common.drop("term"), ["lang", "digest", "apart"]).where("share > common").withColumn(
        "value", F.col("share") - F.col("common"))
    group = Window.partitionBy("lang", "source")
    leading = above.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    terms = leading.join(common.drop("common"), ["lang", "digest", "apart"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    ranked = pairs.unionByName(terms).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
