"""Bloom filters of a fixed size, filled by all tasks together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FILTER_BITS = 1 << 26
_BLOCK_BITS = 1 << 19


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two places of every 64-bit hash in a filter of so many bits: all
    first places, then all second ones."""
    h = hashes.astype(np.int64).view(np.uint64)
    other = (h >> np.uint64(33)) * np.uint64(0x9E3779B1)
    return np.concatenate([h % np.uint64(bits), other % np.uint64(bits)]).astype(np.int64)


def _bit(places: np.ndarray) -> np.ndarray:
    """The bit of each place within its byte."""
    return np.uint8(128) >> (places & 7).astype(np.uint8)


def _mark(filled: np.ndarray, places: np.ndarray) -> None:
    """Set the bits at places, which are sorted."""
    at = places >> 3
    first = np.flatnonzero(np.diff(at, prepend=-1))
    if len(first):
        filled[at[first]] |= np.bitwise_or.reduceat(_bit(places), first)


def filled_once_and_twice(frames: Iterator[pd.DataFrame], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of the column `hashes`, of places hit once and hit twice, with
    eight places to a byte: a task holds nothing larger."""
    once, twice = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)
    for frame in frames:
        if len(frame):
            found, counts = np.unique(
                places(np.concatenate(frame["hashes"].tolist()), bits), return_counts=True)
            _mark(twice, found[((once[found >> 3] & _bit(found)) != 0) | (counts > 1)])
            _mark(once, found)
    return once, twice


def fill_filter(hashes: DataFrame, repeated: bool = False, bits: int = FILTER_BITS) -> bytes:
    """The filter of all hashes in the array column `hashes`, or with
    `repeated` of those that occur at least twice.

    Each task fills two filters, of places hit once and hit twice. They are
    merged block by block: a place was hit twice if one task hit it twice or two
    tasks hit it. The result has `bits` bits at any size of the input, so it is
    safe to send to every task; a fuller one only lets more rows through."""
    block = min(_BLOCK_BITS, bits)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = filled_once_and_twice(frames, bits)
        for start in range(0, bits // 8, block // 8):
            part = slice(start, start + block // 8)
            if once[part].any():
                yield pd.DataFrame({
                    "block": [start // (block // 8)], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple] = {}
        for frame in frames:
            for number, once, twice in zip(frame["block"], frame["once"], frame["twice"]):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if number in merged:
                    seen, again = merged[number]
                    once, twice = seen | once, again | twice | (seen & once)
                merged[number] = once, twice
        rows = [(n, pair[repeated].tobytes()) for n, pair in merged.items()]
        yield pd.DataFrame(rows, columns=["block", "places"])

    parts = hashes.select("hashes").mapInPandas(fill, "block int, once binary, twice binary")
    # bits / 8 bytes in all
    blocks = parts.repartition("block").mapInPandas(merge, "block int, places binary").collect()
    out = np.zeros(bits // 8, dtype=np.uint8)
    for b in blocks:
        start = b["block"] * (block // 8)
        out[start : start + block // 8] = np.frombuffer(b["places"], np.uint8)
    return out.tobytes()


def may_contain(filled: bytes, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the filter."""
    data = np.frombuffer(filled, dtype=np.uint8)
    at = places(hashes, len(data) * 8)
    hit = ((data[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)
    return hit[: len(hashes)] & hit[len(hashes) :]
