"""Finding test items of benchmarks inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.hashing import U, chunks, mix, shingle_hashes, word_hashes
from paylens.llm.tables import keep, text_rows

WORDS = 5
CONTAINMENT = 0.75
FUNCTIONS = 16
BLOCK_SHINGLES = 4_000_000


def item_sets(benchmark: DataFrame, words: int = WORDS) -> DataFrame:
    """item_id, width, shingles: each item's set of shingles of `width` words,
    five or, for shorter items, all they have. Items without words are left out."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in chunks(texts):
                counts = np.diff(word_hashes(texts[a:b])[1])
                found = []
                for i in np.flatnonzero(counts):
                    width = int(min(words, counts[i]))
                    own = np.unique(shingle_hashes([texts[a + i]], width)[0])
                    found.append((frame["item_id"].iloc[a + i], width, own.view(np.int64)))
                yield pd.DataFrame(found, columns=["item_id", "width", "shingles"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return text_rows(benchmark, "item_id", "text").mapInPandas(
        run, f"item_id {kind}, width int, shingles array<long>")


class ItemIndex:
    """Min-hash sketches of a bounded block of items, partitioned by size.

    A min-hash agrees with a document exactly when the item's shingle of the
    smallest hash value lies in the document, so the share of an item's
    functions that agree estimates the share of the item found there, however
    long the document. Items of a power-of-two size class share their number of
    functions: as many as they have shingles, `functions` at most."""

    def __init__(self, rows: list, functions: int, containment: float):
        self.ids = [r.item_id for r in rows]
        self.sets = [np.array(r.shingles, dtype=np.int64).view(U) for r in rows]
        self.containment = containment
        self.least = np.zeros(len(rows), dtype=np.int64)
        self.by_width = {}
        found: dict[int, list] = {}
        for i, row in enumerate(rows):
            own = self.sets[i]
            size_class = 1 << (len(own).bit_length() - 1)
            if size_class <= functions:
                sketch = own
            else:
                sketch = np.unique([own[mix(own ^ U(7919 * k + 1)).argmin()] for k in range(functions)])
            # with 16 functions, three quarters of an item miss this bound once in 10^6
            self.least[i] = max(1, int(len(sketch) * containment / 4))
            found.setdefault(row.width, []).append((sketch, np.full(len(sketch), i)))
        for width, parts in found.items():
            keys, items = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys, kind="stable")
            self.by_width[width] = keys[order], items[order]

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of every item with enough of its
        shingles in the text, counted exactly."""
        for width, (keys, items) in self.by_width.items():
            values, begins = shingle_hashes(texts, width)
            at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            hits = np.flatnonzero(keys[at] == values)
            owners = np.searchsorted(begins, hits, side="right") - 1
            for text in np.unique(owners):
                own = np.unique(values[begins[text] : begins[text + 1]])
                present = np.isin(keys, own[np.isin(own, keys)])
                candidates, agreeing = np.unique(items[present], return_counts=True)
                for item in candidates[agreeing >= self.least[candidates]]:
                    shared = int(np.isin(self.sets[item], own, assume_unique=True).sum())
                    if shared >= self.containment * len(self.sets[item]):
                        yield int(text), int(item), shared


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    functions: int = FUNCTIONS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least
    `containment` of the five-word shingles: doc_id, item_id, item_shingles,
    shared_shingles, containment.

    The items are searched in blocks of about `block_shingles` shingles, the
    bound of what a task is sent; every block meets every whole document. A
    missing text holds nothing and items without words are never found. Items
    of fewer than five words are looked for as one run of words. Repeated rows
    give repeated pairs."""
    items = keep(item_sets(benchmark), "items")
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = max(1, -(-total // block_shingles))
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {kinds[0]}, item_id {kinds[1]}, item_shingles long, shared_shingles long, "
              "containment double")
    texts = text_rows(docs, "doc_id", "text")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex(rows, functions, containment))

        def run(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                texts = frame["text"].tolist()
                for a, b in chunks(texts):
                    pairs = [
                        (frame["doc_id"].iloc[a + i], index.value.ids[j], len(index.value.sets[j]), n,
                         n / len(index.value.sets[j]))
                        for i, j, n in index.value.matches(texts[a:b])]
                    yield pd.DataFrame(pairs, columns=[
                        "doc_id", "item_id", "item_shingles", "shared_shingles", "containment"])

        part = texts.mapInPandas(run, schema)
        found = part if found is None else found.unionByName(part)
    return found
