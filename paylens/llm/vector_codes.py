"""Short codes for vectors: each quarter of a vector is replaced by the number of
the nearest entry in a codebook that a few exact k-means rounds fit to all vectors.

The quarters are sorted along a Hilbert curve and cut into flat blocks of neighbours
that store their bounding box and sums. Distances between box and entries leave each
block a short list of entries that can be nearest to any of its vectors; only those
are compared, in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.packing import hilbert_keys
from paylens.llm.tables import keep

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 27  # components are held within this, so that sums of squares fit 64 bits
BLOCK = 128
_CELL_BITS = 3
_EXACT = 1 << 23  # floating-point sums of squares of components below this are exact


@dataclass
class VectorCodes:
    """codes: row, vec_id, label, code (two hex digits per part) and error (squared
    distance in whole numbers). codebooks: whole numbers by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all codebook entries' components, joined by commas."""
        return sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """row, vec_id, label and vector, with every component x as floor(1024 x); rows
    whose vector is missing or holds a missing or infinite component are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0)).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label",
        F.transform("embedding", lambda x: F.greatest(
            F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")).alias("vector"))


def _blocks(rows: DataFrame, codebooks: np.ndarray, block: int) -> DataFrame:
    """part, rows, vectors (row after row), low, high and sums of every flat block."""
    parts, _, width = codebooks.shape
    low = codebooks.min(axis=1)
    step = np.maximum(1, codebooks.max(axis=1) - low + 1)

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                pieces = np.stack(frame["vector"].tolist()).astype(np.int64).reshape(len(frame), parts, width)
                cells = np.clip((pieces - low) * (1 << _CELL_BITS) // step, 0, (1 << _CELL_BITS) - 1)
                for part in range(parts):
                    # a few leading coordinates if all do not fit the key
                    used = cells[:, part, : 62 // _CELL_BITS]
                    yield pd.DataFrame({
                        "part": part, "place": hilbert_keys(used, _CELL_BITS), "row": frame["row"].array,
                        "piece": list(pieces[:, part].astype(np.int32))})

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part = frame["part"].to_numpy()
            for number in np.unique(part):
                own = frame[part == number]
                pieces, names = np.stack(own["piece"].tolist()), own["row"].to_numpy()
                cuts = [slice(a, a + block) for a in range(0, len(own), block)]
                yield pd.DataFrame({
                    "part": number, "rows": [names[c] for c in cuts], "vectors": [pieces[c].ravel() for c in cuts],
                    "low": [pieces[c].min(axis=0) for c in cuts], "high": [pieces[c].max(axis=0) for c in cuts],
                    "sums": [pieces[c].sum(axis=0, dtype=np.int64) for c in cuts]})

    placed = rows.select("row", "vector").mapInPandas(locate, "part int, place long, row long, piece array<int>")
    order = ["part", "place", "row"]  # the row splits equal vectors over tasks
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        gather, "part int, rows array<long>, vectors array<int>, low array<int>, high array<int>, sums array<long>")


def candidates(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For every box, which entries can be nearest to a vector inside it: those no
    further from the box than the least distance that holds for all of the box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
    furthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= furthest.min(axis=1, keepdims=True)


def nearest_entries(pieces: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per piece the nearest entry, the first of equals, and the squared distance."""
    kind = np.float64 if max(np.abs(pieces).max(), np.abs(entries).max()) < _EXACT else np.int64
    x, y = pieces.astype(kind), entries.astype(kind)
    distances = (y * y).sum(axis=1) - 2 * (x @ y.T)
    best = distances.argmin(axis=1)
    return best, (distances[np.arange(len(x)), best] + (x * x).sum(axis=1)).astype(np.int64)


def _listed(frame: pd.DataFrame, codebooks: np.ndarray) -> Iterator[tuple[pd.Series, np.ndarray]]:
    """Every block with its short list of entries."""
    for part, own in frame.groupby("part"):
        low, high = np.stack(own["low"].tolist()).astype(np.int64), np.stack(own["high"].tolist()).astype(np.int64)
        for start in range(0, len(own), 256):
            lists = candidates(low[start : start + 256], high[start : start + 256], codebooks[part])
            for i, entries in enumerate(lists):
                yield own.iloc[start + i], np.flatnonzero(entries)


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the pieces nearest to it;
    entries that are nearest to none stay."""
    parts, entries, width = codebooks.shape

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), dtype=np.int64)
        for frame in frames:
            for block, listed in _listed(frame, codebooks):
                if len(listed) == 1:
                    sums[block["part"], listed[0]] += block["sums"]
                    counts[block["part"], listed[0]] += len(block["rows"])
                else:
                    pieces = block["vectors"].reshape(-1, width)
                    best, _ = nearest_entries(pieces, codebooks[block["part"]][listed])
                    np.add.at(sums[block["part"]], listed[best], pieces)
                    np.add.at(counts[block["part"]], listed[best], 1)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "count": counts[part, entry], "sums": list(sums[part, entry])})

    found = blocks.mapInPandas(run, "part int, entry int, count long, sums array<long>")
    # at most one row per entry
    rows = found.groupBy("part", "entry").agg(
        F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
    out = codebooks.copy()
    for r in rows:
        out[r["part"], r["entry"]] = np.array(r["sums"], dtype=np.int64) // r["count"]
    return out


def _assigned(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """row, code and error of every piece, its code at its part's place in the whole."""
    parts = len(codebooks)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, listed in _listed(frame, codebooks):
                best, error = nearest_entries(
                    block["vectors"].reshape(len(block["rows"]), -1), codebooks[block["part"]][listed])
                place = 256 ** (parts - 1 - int(block["part"]))
                yield pd.DataFrame({"row": block["rows"], "code": listed[best] * place, "error": error})

    return blocks.mapInPandas(run, "row long, code long, error long")


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, block: int = BLOCK
) -> VectorCodes:
    """Codes for the rows (vec_id, embedding, label) of `vectors`.

    Components x count as floor(1024 x), those beyond 131072 as that. The codebooks
    start from the `entries` rows of smallest id; in each round every piece goes to its
    nearest entry, the first of equals, and every entry becomes the mean of its pieces,
    rounded down. Rows with a missing vector or component and with infinite or undefined
    ones are left out, as are vectors whose length differs from that of the smallest id.
    Repeated rows are rows of their own. Without any vector the codebooks are empty."""
    if entries > 256 or parts > 7:
        raise ValueError("codes have two hex digits for each of at most 7 parts")
    rows = keep(whole_vectors(vectors), "vectors")
    order = ["vec_id", "vector", "row"]
    first = rows.orderBy(*order).select(F.size("vector")).first()
    length = first[0] if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = rows.orderBy(*order).limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in start], dtype=np.int64).reshape(len(start), parts, length // parts)
    codebooks = codebooks.transpose(1, 0, 2).copy()
    if not start:
        return VectorCodes(rows.select(
            "row", "vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), codebooks)
    blocks = keep(_blocks(rows, codebooks, block), "blocks")
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    found = _assigned(blocks, codebooks).groupBy("row").agg(F.sum("code").alias("code"), F.sum("error").alias("error"))
    codes = rows.select("row", "vec_id", "label").join(found, "row").select(
        "row", "vec_id", "label", F.lower(F.lpad(F.hex("code"), 2 * parts, "0")).alias("code"), "error")
    return VectorCodes(codes, codebooks)
