"""Removing long byte strings that occur more than once in a corpus.

A suffix array of every position would hold many times the corpus. Here only
positions that the text itself chooses are sorted: every string of `length`
bytes holds a run of half its length with the smallest hash, its anchor, and
equal strings have equal anchors. Anchors that occur once are dropped before any
text moves; the suffixes at the others are sorted, and the common bytes to both
sides of neighbours tell which strings repeat, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.filters import fill_filter, may_contain
from paylens.llm.hashing import U, mix, prefix_sums, substring_hashes, window_hashes
from paylens.llm.suffix_sort import common_prefix, deep_shallow_order
from paylens.llm.tables import keep, text_rows

LENGTH = 400
SORTED_TOGETHER = 64
WAYS = 4
_INDEX_BITS = 20


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of `length` bytes into runs with one anchor:
    anchor hash, hash of the run's bytes, first start, number of starts, and the
    anchor's distance from the first start."""
    gram = length // 2
    span = length - gram + 1
    step = (1 << _INDEX_BITS) - length  # long texts in blocks, so that places fit the index bits
    found = []
    for origin in range(0, len(data) - length + 1, step):
        sums = prefix_sums(data[origin : origin + step + length - 1])
        hashes = window_hashes(sums, gram)
        # the smallest hash of each string's runs, the first of equal ones
        ranked = (hashes & U(2**64 - 2**_INDEX_BITS)) | np.arange(len(hashes), dtype=U)
        padded = np.full(-(-len(ranked) // span) * span, U(2**64 - 1))
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(sums) - length
        anchors = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & U(2**_INDEX_BITS - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        counts = np.diff(np.r_[first, n])
        at = anchors[first]
        whole = substring_hashes(sums, first, first + counts - 1 + length)
        found.append((hashes[at], whole, first + origin, counts, at - first))
    return tuple(np.concatenate(x) for x in zip(*found))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            docs, parts, size = [], [], 0
            for doc, text in zip(frame["doc"], frame["text"]):
                data = _bytes(text)
                if len(data) >= length:
                    parts.append(segments(data, length))
                    docs.append(np.full(len(parts[-1][0]), doc))
                    size += len(docs[-1])
                if size > 200_000:
                    yield table(docs, parts)
                    docs, parts, size = [], [], 0
            if parts:
                yield table(docs, parts)

    def table(docs: list, parts: list) -> pd.DataFrame:
        gram, whole, start, count, at = (np.concatenate(x) for x in zip(*parts))
        return pd.DataFrame({
            "gram": gram.view(np.int64), "segment": whole.view(np.int64), "doc": np.concatenate(docs),
            "start": start, "count": count.astype(np.int32), "at": at.astype(np.int32)})

    return rows.select("doc", "text").mapInPandas(
        run, "gram long, segment long, doc long, start long, count int, at int")


def repeated_in_group(
    left: list[bytes], right: list[bytes], counts: list[int], known: list[bool], length: int
) -> Iterator[tuple[int, int, int]]:
    """(segment, first start, last start) of strings that another segment holds.

    left and right are the bytes before each segment's anchor and from it on. A
    string with d bytes before the anchor repeats if some other segment has d
    common bytes before and length - d from the anchor on. The suffixes from the
    anchors on are sorted; from each, partners are met in order of falling common
    prefix, until all its strings are found or the prefix is too short."""
    order = deep_shallow_order(right)
    back = [x[::-1] for x in left]
    for place, (i, _) in enumerate(order):
        if known[i]:
            continue
        most = len(left[i])
        least = most - counts[i] + 1
        open_from = least  # strings with fewer bytes before the anchor are found
        seen: list[tuple[int, int]] = []
        for step in (-1, 1):
            prefix, j = len(right[i]), place
            while True:
                j += step
                if not 0 <= j < len(order):
                    break
                prefix = min(prefix, order[j + 1 if step < 0 else j][1])
                if length - prefix > most:
                    break
                low, high = max(least, length - prefix), min(most, common_prefix(back[i], back[order[j][0]]))
                if low <= high:
                    seen.append((low, high))
                    if low <= open_from <= high:
                        open_from = high + 1
                        if open_from > most:
                            break
            if open_from > most:
                break
        for low, high in seen:
            yield i, most - high, most - low


def _sort_groups(texts: DataFrame, length: int) -> DataFrame:
    """doc, first, last (exclusive): repeated bytes of segments whose anchors meet
    in one task."""

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        left = [b[:a] for b, a in zip(frame["bytes"], frame["at"])]
        right = [b[a:] for b, a in zip(frame["bytes"], frame["at"])]
        starts, docs = frame["start"].tolist(), frame["doc"].tolist()
        found = [
            (docs[i], starts[i] + first, starts[i] + last + length)
            for i, first, last in repeated_in_group(
                left, right, frame["count"].tolist(), frame["known"].tolist(), length)]
        return pd.DataFrame(found, columns=["doc", "first", "last"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            whole = (frame["gram"] != frame["gram"].iloc[-1]).to_numpy() if len(frame) else np.zeros(0, bool)
            held = frame[~whole]
            yield settle(frame[whole])
        if held is not None:
            yield settle(held)

    return texts.repartition("gram").sortWithinPartitions("gram").mapInPandas(
        run, "doc long, first long, last long")


def _narrowed(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """The pieces cut into runs of at most `width` strings, by the number of bytes
    before the anchor. The strings of a run share more bytes than the anchor, and
    those bytes name the run's group, so that equal strings stay together."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            held = frame["bytes"].tolist()
            sums = prefix_sums(np.frombuffer(b"".join(held), dtype=np.uint8))
            begins = np.cumsum([0] + [len(b) for b in held])[:-1]
            most = frame["at"].to_numpy().astype(np.int64)
            least = most - frame["count"].to_numpy() + 1
            times = most // width - least // width + 1
            row = np.repeat(np.arange(len(frame)), times)
            block = least[row] // width + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            low, high = np.maximum(least[row], block * width), np.minimum(most[row], block * width + width - 1)
            anchor = begins[row] + most[row]
            furthest = np.minimum(block * width + width - 1, length - length // 2)
            shared = substring_hashes(sums, anchor - block * width, anchor + length - furthest)
            first, last = most[row] - high, most[row] - low + length
            yield pd.DataFrame({
                "gram": mix(shared + block.astype(U)).view(np.int64),
                "segment": substring_hashes(sums, begins[row] + first, begins[row] + last).view(np.int64),
                "doc": frame["doc"].to_numpy()[row], "start": frame["start"].to_numpy()[row] + first,
                "count": (high - low + 1).astype(np.int32), "at": high.astype(np.int32),
                "known": frame["known"].to_numpy()[row],
                "bytes": [held[i][a:b] for i, a, b in zip(row, first, last)]})

    return pieces.select("doc", "start", "count", "at", "known", "bytes").mapInPandas(
        run, "gram long, segment long, doc long, start long, count int, at int, known boolean, bytes binary")


def _split_groups(pieces: DataFrame, length: int, together: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Repeated bytes (doc, first, last) found while groups of more than `together`
    pieces are split, and the pieces of the groups that are then small enough.

    Runs that are equal as a whole repeat, and one of them stands for all; runs that
    share their group with no other are done. So what goes on are the runs at the
    edge of a common passage, and their number does not grow from step to step.
    Runs of one string are all settled."""
    width = 1
    while width <= length - length // 2:
        width *= WAYS
    found, small = [], []
    large = pieces.where(F.col("kinds") > together)
    while width > 1 and not large.isEmpty():
        width //= WAYS
        runs = keep(_narrowed(large, length, width), "runs")
        alike = keep(runs.groupBy("gram", "segment").agg(
            F.count("*").alias("n"), F.max("known").alias("known"),
            F.min(F.struct("doc", "start", "count", "at", "bytes")).alias("one")), "alike")
        found.append(runs.where("not known").drop("bytes").join(
            alike.where("n > 1").select("gram", "segment"), ["gram", "segment"]).select(
            "doc", F.col("start").alias("first"), (F.col("start") + F.col("count") - 1 + length).alias("last")))
        kinds = alike.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
        split = keep(alike.join(kinds, "gram").select(
            "gram", "one.*", (F.col("known") | (F.col("n") > 1)).alias("known"), "kinds"), "pieces")
        small.append(split.where(F.col("kinds") <= together))
        large = split.where(F.col("kinds") > together)
    return found, small


def remove_repeats(docs: DataFrame, length: int = LENGTH, together: int = SORTED_TOGETHER) -> DataFrame:
    """Cut every byte that a string of `length` bytes covers which also starts
    anywhere else in the corpus, the same document included.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (the remaining bytes, which need not be valid
    UTF-8). A missing text is empty; repeated rows repeat each other's text, so
    from `length` bytes on both are cut."""
    spark = docs.sparkSession
    rows = text_rows(docs, "doc_id", "text").withColumn("doc", F.xxhash64("doc_id", "text"))
    anchors = keep(_anchors(rows, length), "anchors")
    grams = keep(anchors.groupBy("gram").count().where("count > 1").select("gram"), "grams")
    marks = keep(anchors.join(grams, "gram"), "marks")
    classes = keep(marks.groupBy("gram", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "count", "at")).alias("one")), "classes")
    kinds = keep(classes.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    again = keep(classes.where("n > 1").select("gram", "segment"), "again")
    found = marks.join(again, ["gram", "segment"]).select(
        "doc", F.col("start").alias("first"), (F.col("start") + F.col("count") - 1 + length).alias("last"))

    # only documents with a repeated anchor are shuffled with their text; the filter has a fixed size
    candidates = spark.sparkContext.broadcast(
        fill_filter(marks.select("doc").distinct().select(F.array("doc").alias("hashes"))))

    @F.pandas_udf("boolean")
    def suspected(ids: pd.Series) -> pd.Series:
        return pd.Series(may_contain(candidates.value, ids.to_numpy()))

    split = rows.withColumn("suspected", suspected("doc"))
    texts = keep(split.where("suspected").drop("suspected"), "texts")
    wanted = classes.join(kinds, "gram").select(
        "one.*", F.struct("gram", "one.start", "one.count", "one.at", (F.col("n") > 1).alias("known"),
                          "kinds").alias("piece")).groupBy("doc").agg(F.collect_list("piece").alias("pieces"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, text, pieces in zip(frame["doc"], frame["text"], frame["pieces"]):
                data = text.encode("utf-8", "surrogatepass")
                part = pd.DataFrame(list(pieces))
                part["doc"] = doc
                part["bytes"] = [
                    data[s : s + n - 1 + length] for s, n in zip(part["start"], part["count"])]
                yield part

    pieces = keep(texts.select("doc", "text").dropDuplicates(["doc"]).join(wanted, "doc").mapInPandas(
        cut, "gram long, start long, count int, at int, known boolean, kinds long, doc long, bytes binary"), "pieces")
    settled, small = _split_groups(pieces, length, together)
    sorted_together = pieces.where(F.col("kinds") <= together)
    for part in small:
        sorted_together = sorted_together.unionByName(part)
    spans = found.unionByName(_sort_groups(sorted_together, length))
    for part in settled:
        spans = spans.unionByName(part)
    by_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, spans in zip(frame["doc_id"].array, frame["text"], frame["spans"]):
                data = _bytes(text)
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                if spans is not None and len(spans):
                    edges = np.array([(s["first"], s["last"]) for s in spans])
                    np.add.at(depth, edges[:, 0], 1)
                    np.add.at(depth, edges[:, 1], -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                out.append((doc, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cleaned = texts.join(by_doc, "doc", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    untouched = split.where(~F.col("suspected")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return cleaned.unionByName(untouched)
