"""A factorisation machine that scores how good a document's text is."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.hashing import chunks, word_hashes
from paylens.llm.tables import text_rows

WORD_BUCKETS = 1 << 14
FACTORS = 4
TRAINING_ROWS = 6_000
ROUNDS = 120

# Byte classes counted for the structure features.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", ".,;:!?", "\n", " \t"]
STRUCTURE = len(_CLASSES) + 4


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts: (text, feature, value) in order of text.

    Hashed words weigh the root of their count, scaled to length one per text.
    The structure features are shares of byte classes, mean word length,
    distinct words, length of the text and a constant."""
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    owner = np.repeat(np.arange(len(texts)), counts)
    cells, often = np.unique(
        owner * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    row, column = cells // WORD_BUCKETS, cells % WORD_BUCKETS
    value = np.sqrt(often / np.maximum(counts[row], 1))
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(e) for e in encoded])
    data = np.frombuffer(b"".join(encoded) + b"\0", dtype=np.uint8)
    ends = np.cumsum(sizes)
    dense = np.zeros((len(texts), STRUCTURE))
    for k, members in enumerate(_CLASSES):
        table = np.zeros(256, dtype=np.int64)
        table[[ord(c) for c in members]] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        dense[:, k] = np.minimum(3, (sums[ends] - sums[ends - sizes]) / np.maximum(counts, 1))
    dense[:, -4] = np.minimum(3, sizes / np.maximum(counts, 1) / 6)
    dense[:, -3] = np.bincount(row, minlength=len(texts)) / np.maximum(counts, 1)
    dense[:, -2] = np.log1p(counts) / 10
    dense[:, -1] = counts == 0
    row = np.concatenate([row, np.repeat(np.arange(len(texts)), STRUCTURE)])
    column = np.concatenate([column, np.tile(np.arange(STRUCTURE) + WORD_BUCKETS, len(texts))])
    return row, column, np.concatenate([value, dense.ravel()])


@dataclass
class FactorisationMachine:
    """bias + sum of w_i x_i + sum over pairs of <v_i, v_j> x_i x_j; the pairs
    cost linear time, as half of (sum of v_i x_i)^2 - sum of (v_i x_i)^2."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, row, column, value, n: int) -> tuple[np.ndarray, np.ndarray]:
        total = self.bias + np.bincount(row, self.weights[column] * value, n)
        sums = np.zeros((n, self.factors.shape[1]))
        for f in range(self.factors.shape[1]):
            part = self.factors[column, f] * value
            sums[:, f] = np.bincount(row, part, n)
            total += (sums[:, f] ** 2 - np.bincount(row, part**2, n)) / 2
        return total, sums

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(*features(texts), len(texts))[0], -30, 30)))

    @classmethod
    def fit(cls, row, column, value, labels: np.ndarray, rounds: int = ROUNDS, penalty: float = 2e-4):
        """Minimise the log loss over all rows by Adam steps."""
        size = WORD_BUCKETS + STRUCTURE
        n = len(labels)
        start = np.random.default_rng(11).normal(0, 0.05, (size, FACTORS))
        theta = np.column_stack([np.zeros(size), start])
        model = cls(float(np.log((labels.sum() + 1) / (n - labels.sum() + 1))), theta[:, 0], theta[:, 1:])
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, rounds + 1):
            total, sums = model.raw(row, column, value, n)
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / n
            pull = error[row] * value
            slope = np.empty_like(theta)
            slope[:, 0] = np.bincount(column, pull, size)
            for f in range(FACTORS):
                slope[:, f + 1] = np.bincount(
                    column, pull * (sums[row, f] - theta[column, f + 1] * value), size)
            slope += penalty * theta
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
            model.weights, model.factors = theta[:, 0], theta[:, 1:]
            model.bias -= 2 * error.sum()
        return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their
    id. `labels` has doc_id and quality (1 good, 0 bad). Without any labelled
    document every text scores one half."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in chunks(texts):
                row, column, value = features(texts[a:b])
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(1, b - a))
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[a:b].array, "label": frame["label"].iloc[a:b].array,
                    "columns": [x.astype("<i4").tobytes() for x in np.split(column[order], cuts)],
                    "values": [x.astype("<f4").tobytes() for x in np.split(value[order], cuts)]})

    # at most max_rows ids and labels, whatever the size of the corpus
    labelled = text_rows(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = labelled.mapInPandas(run, "doc_id long, label int, columns binary, values binary").collect()
    if not rows:
        size = WORD_BUCKETS + STRUCTURE
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    rows.sort(key=lambda r: (r.doc_id, r["columns"], r["values"]))
    column = [np.frombuffer(r["columns"], dtype="<i4") for r in rows]
    value = np.concatenate([np.frombuffer(r["values"], dtype="<f4") for r in rows]).astype(float)
    row = np.repeat(np.arange(len(rows)), [len(c) for c in column])
    return FactorisationMachine.fit(
        row, np.concatenate(column), value, np.array([r.label for r in rows], dtype=float))


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of docs and `quality_score`, from 0 to 1, higher for better
    texts; a missing text scores as an empty one. A column of that name is
    replaced."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate(
                [shared.value.score(texts[a:b]) for a, b in chunks(texts)] or [np.zeros(0)]))

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit(""))))
