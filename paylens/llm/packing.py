"""Packing documents into fixed-length training sequences along a
space-filling curve, so that a sequence holds documents that use like words."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.hashing import chunks
from paylens.llm.tables import keep, text_rows

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DIMENSIONS, BITS = 4, 10
_CACHED_WORDS = 500_000
# The vocabulary cuts between letters and the marks or digits after them, so texts may be cut there too.
_LETTERS, _MARKS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_MARKS[ord("!") : ord("~") + 1] = True
_MARKS[ord("A") : ord("Z") + 1] = _MARKS[ord("a") : ord("z") + 1] = False
_PROBE = "One  Two,three \n\tÜber été's 2024-x (T\u0308) 日本 "
_LAST_LATIN = "\u024f"
# Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_COMBINING = re.compile(rb"\xcc|\xcd[\x80-\xaf]")
_SPECIAL = re.compile(rb"<\|(?:start|end)oftext\|>")


class WordTokens(dict):
    """Token ids (little-endian, unsigned 32-bit) by word or run of marks.

    The vocabulary folds case, drops white space and never joins across it, so
    the ids of a text are those of its pieces in order. The first _CACHED_WORDS
    pieces, which include the frequent ones, are encoded once for a process; others
    once for each batch of texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        whole = self.tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode([_PROBE]) != [struct.pack(f"<{len(whole)}I", *whole)]:
            raise ValueError(f"{path} joins or tells apart what lies between words")

    def _pieces(self, texts: list[str]) -> list[list[bytes]]:
        folded = [text.encode().lower() for text in texts]
        # a special token's name is one piece as it stands, capitals and all, and a capital
        # joins a mark that follows it before it is folded
        whole = {i for i, text in enumerate(folded)
                 if b"<|" in text and _SPECIAL.search(text) or _COMBINING.search(text)}
        # all texts at once get a blank after each word that a mark follows
        data = np.frombuffer(b"\n".join(folded), dtype=np.uint8)
        ends = np.flatnonzero(_LETTERS[data[:-1]] & _MARKS[data[1:]]) + 1
        begins = np.cumsum([0] + [len(text) + 1 for text in folded])
        begins = (begins + np.searchsorted(ends, begins)).tolist()
        spaced = np.insert(data, ends, ord(" ")).tobytes()
        return [texts[i].encode().split() if i in whole else spaced[a:b].split()
                for i, (a, b) in enumerate(zip(begins, begins[1:]))]

    def _codes(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        split, rest = self.tokenizer.model.tokenize, []
        for piece in pieces:
            word = piece.decode()
            if word.isalpha() and word.islower() and (word.isascii() or max(word) <= _LAST_LATIN):
                # nothing to fold or cut, so the vocabulary's merges of byte symbols alone decide
                ids = [token.id for token in split(piece.decode("latin-1").translate(_BYTE_SYMBOLS))]
                yield piece, struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.append((piece, word))
        found = self.tokenizer.encode_batch_fast([word for _, word in rest], add_special_tokens=False)
        for (piece, _), code in zip(rest, found):
            yield piece, struct.pack(f"<{len(code.ids)}I", *code.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = self._pieces(texts)
        found = [list(map(self.get, p)) for p in pieces]
        new = {piece for p, codes in zip(pieces, found) if None in codes
               for piece, code in zip(p, codes) if code is None}
        room = max(0, _CACHED_WORDS - len(self))
        fresh = dict(self._codes(list(new)))
        self.update(islice(fresh.items(), room))
        return [b"".join([fresh[piece] if code is None else code for piece, code in zip(p, codes)]
                         if None in codes else codes) for p, codes in zip(pieces, found)]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells, one row per point with
    `bits` bits per coordinate (Skilling's transform)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[n - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Project each document's normalised token counts onto a few random
    directions and number the cells they fall in along the Hilbert curve."""
    points = np.zeros((len(documents), directions.shape[1]))
    for i, ids in enumerate(documents):
        kinds, counts = np.unique(ids, return_counts=True)
        points[i] = counts @ directions[kinds % len(directions)] / max(1.0, np.linalg.norm(counts))
    cells = (1 + np.tanh(points / 2)) / 2 * (1 << BITS)
    return hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS)


def tokenize(docs: DataFrame, tokenizer_path: str, end_token: int = END_OF_DOCUMENT) -> DataFrame:
    """doc_id, curve, ids: each document's token ids with the end token, as 16-bit
    integers where the vocabulary allows, and its place along the curve."""
    end = np.array([end_token], dtype="<u4").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_tokens(tokenizer_path)
        size = words.tokenizer.get_vocab_size()
        kind = "<u2" if size <= 1 << 16 else "<u4"
        directions = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype(np.float32)
        for frame in frames:
            texts = frame["text"].tolist()
            for a, b in chunks(texts):
                ids = [np.frombuffer(x + end, dtype="<u4") for x in words.encode(texts[a:b])]
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[a:b].array,
                    "curve": curve_keys(ids, directions),
                    "ids": [x.astype(kind).tobytes() for x in ids],
                    "width": int(kind[-1]),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_rows(docs, "doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, curve long, ids binary, width int")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Cut all documents into sequences of `sequence_tokens` tokens.

    Documents are range-sorted by their place along a Hilbert curve through
    their projected token counts; the id breaks ties, so that a large group of
    copies still spreads over tasks. Each task lays its documents end to end and
    cuts every `sequence_tokens` tokens; what is left at its end is cut into
    sequences whose lengths are powers of two, which need no padding.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (within the sequence). A missing or empty text is a document of the
    end token alone; repeated rows are packed once each; an empty table gives
    no rows."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # written once, as range-sorting reads its input twice
    tokens = keep(tokenize(docs, path, end_token), "tokens")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(parts, "curve", "doc_id").sortWithinPartitions(
        "curve", "doc_id").withColumn("part", F.spark_partition_id())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, used, part, pieces = 0, 0, 0, []

        def rows(found: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(
                found, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for frame in frames:
            out = []
            for doc, raw, width, part in zip(
                    frame["doc_id"].array, frame["ids"], frame["width"], frame["part"]):
                ids = np.frombuffer(raw, dtype=f"<u{width}")
                start = 0
                while start < len(ids):
                    taken = min(len(ids) - start, sequence_tokens - used)
                    piece = ids[start : start + taken].astype("<u4")
                    pieces.append((doc, start, piece, len(ids), (part << 32) + sequence, used))
                    start, used = start + taken, used + taken
                    if used == sequence_tokens:
                        out += [(*p[:2], p[2].tobytes(), *p[3:]) for p in pieces]
                        sequence, used, pieces = sequence + 1, 0, []
            yield rows(out)
        out = []
        room = filled = 0
        for doc, start, ids, total, _, _ in pieces:
            while len(ids):
                if filled == room:
                    sequence, filled = sequence + (room > 0), 0
                    room = 1 << (used.bit_length() - 1)
                    used -= room
                piece = ids[: room - filled]
                out.append((doc, start, piece.tobytes(), total, (part << 32) + sequence, filled))
                start, ids, filled = start + len(piece), ids[len(piece):], filled + len(piece)
        yield rows(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = ordered.mapInPandas(
        run, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return cut.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
        "doc_tokens", "sequence_id", "offset")
