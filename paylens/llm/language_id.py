"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A run of three letters is the product
of its letters' vectors, each rotated by its place in the run; a text is the sum
of its runs, and a language the sum of its texts. A text's language is the one
whose sum points most nearly the same way."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.hashing import U, chunks, mix

DIMENSIONS = 1024
RUN = 3
TRAINING_ROWS = 4_000
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"
_AT_ONCE = 2048
_GAP = 32


@cache
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or a blank for what is no letter."""
    out = np.full(0x110000, _GAP, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            out[point] = ord(lower) if len(lower) == 1 else point
    return out


def _numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below `limit`, and the place of each value among them."""
    if limit > 1 << 24:
        return np.unique(values, return_inverse=True)
    place = np.zeros(limit, dtype=np.int32)
    place[values] = 1
    distinct = np.flatnonzero(place)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of letters in all texts, one row of code points each, and
    for every run in order its text and its place among the distinct ones. Anything
    between words is one blank, which is part of runs; none reaches into another text."""
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    letters = _letters()[points]
    # a blank before each text's first word and one after every word
    used = letters != _GAP
    used[1:] |= (letters[:-1] != _GAP) | (owner[1:] != owner[:-1])
    used[:1] = True
    alphabet, letters = _numbered(letters[used], 0x110000)
    owner, size = owner[used], len(alphabet)
    n = max(0, len(letters) - RUN + 1)
    runs = np.zeros(n, dtype=np.int64)
    for k in range(RUN):
        runs = runs * size + letters[k : k + n]
    inside = (owner[:n] == owner[RUN - 1 :]) & (alphabet[letters[1 : n + 1]] != _GAP)
    distinct, place = _numbered(runs[inside], size**RUN)
    points = np.stack([alphabet[distinct // size**k % size] for k in range(RUN)], axis=1) if size else np.zeros((0, RUN))
    return points, owner[:n][inside], place


def run_vectors(points: np.ndarray, dimensions: int) -> np.ndarray:
    """One row of signs per run."""
    words = np.arange(1, dimensions // 64 + 1, dtype=U)
    bits = np.zeros((len(points), dimensions), dtype=np.uint8)
    for k in range(RUN):
        letters, place = np.unique(points[:, k], return_inverse=True)
        random = mix(mix(letters.astype(U) + U(1))[:, None] ^ mix(words))
        own = np.unpackbits(random.astype("<u8").view(np.uint8), axis=1)
        bits ^= np.roll(own, k, axis=1)[place]
    return 1 - 2 * bits.astype(np.float32)


def text_vectors(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row per text, the sum of its runs' vectors. All entries are whole numbers."""
    points, text, run = letter_runs(texts)
    out = np.zeros((len(texts), dimensions), dtype=np.float32)
    for start in range(0, len(points), _AT_ONCE):
        block = points[start : start + _AT_ONCE]
        here = (run >= start) & (run < start + len(block))
        cells = text[here].astype(np.int64) * len(block) + (run[here] - start)
        often = np.bincount(cells, minlength=len(texts) * len(block)).reshape(len(texts), -1)
        out += often.astype(np.float32) @ run_vectors(block, dimensions)
    return out


def _pieces(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are few and short enough to work on at once."""
    for a, b in chunks(texts):
        for start in range(a, b, _AT_ONCE):
            yield start, min(b, start + _AT_ONCE)


@dataclass
class LanguageProfiles:
    """The languages and, row by row, their vectors of length one."""

    languages: list[str]
    vectors: np.ndarray

    def closest(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Per text the language with the largest cosine, and that cosine, 0 at least.
        A text without letters is undetermined."""
        vectors = text_vectors(texts)
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        known = lengths > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = (vectors @ self.vectors.T) / np.where(known, lengths, 1)[:, None]
        best = cosines.argmax(axis=1)
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
        return names, np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0)


def learn_profiles(
    docs: DataFrame, rows_per_language: int = TRAINING_ROWS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Profiles of the languages named in the column `lang`.

    Of each language about `rows_per_language` documents are learnt from, chosen by
    a hash of their id; of the languages, the `max_languages` most frequent. Rows
    without text or language teach nothing."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # at most max_languages rows
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    share = F.least(F.lit(1.0), F.lit(float(rows_per_language)) / F.col("count"))
    chosen = known.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            texts, languages = frame["text"].tolist(), frame["lang"].to_numpy()
            for a, b in _pieces(texts):
                vectors = text_vectors(texts[a:b])
                for language in set(languages[a:b]):
                    found = vectors[languages[a:b] == language].sum(axis=0, dtype=np.float64).astype(np.int64)
                    total[language] = total.get(language, 0) + found
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": list(total.values())})

    sums = (
        chosen.mapInPandas(run, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("cells"))
        .orderBy("lang").select("lang", "cells.total").collect())
    vectors = np.array([r.total for r in sums], dtype=np.float64).reshape(len(sums), DIMENSIONS)
    lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    known = lengths[:, 0] > 0
    return LanguageProfiles(
        [r.lang for r, k in zip(sums, known) if k], (vectors[known] / lengths[known]).astype(np.float32))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """All columns of docs with `language` and `language_score`, the cosine between
    the text and that language from 0 to 1. A missing text and one without a letter
    is `und` with 0, as is every text if no language was learnt. Columns of these
    names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("language string, score double")
    def closest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            found = [shared.value.closest(texts[a:b]) for a, b in _pieces(texts)]
            yield pd.DataFrame({
                "language": [name for names, _ in found for name in names],
                "score": np.concatenate([scores for _, scores in found] or [np.zeros(0)])})

    found = closest(F.coalesce("text", F.lit("")))
    return docs.withColumn("language", found).withColumns(
        {"language_score": F.col("language.score"), "language": F.col("language.language")})
