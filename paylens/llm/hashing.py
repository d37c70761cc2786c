"""Hashes of the words, shingles and byte strings of one text, in numpy.

Every hash comes from one polynomial prefix sum over the text's UTF-8 bytes,
so the hash of any substring costs the same however long it is."""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.int64).astype(U)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z hash as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, U), "down": np.ones(1, U)}


def _power(which: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the base or of its inverse, modulo 2**64."""
    if len(_powers[which]) < n:
        steps = np.full(2 * n, _BASE if which == "up" else _INVERSE, dtype=U)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over the whole word."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One more entry than data has bytes; see substring_hashes."""
    out = np.zeros(len(data) + 1, dtype=U)
    table = _FOLDED if fold_case else _BYTES
    np.cumsum(table[data] * _power("up", len(data)), out=out[1:])
    return out


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from starts to ends (exclusive)."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every substring of the given width."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, dtype=U)
    return mix((sums[width:] - sums[:n]) * _power("down", n))


def chunks(texts: list[str], limit: int = 1 << 18):
    """Ranges of texts of about `limit` characters together (one text at
    least), so that the arrays made from a range stay small."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, A-Z read as a-z, and where each
    text's words begin (one more entry than texts). Words are what blanks,
    tabs, line breaks, form feeds and vertical tabs separate."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _SPACE[data]
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    sums = prefix_sums(data, fold_case=True)
    begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return substring_hashes(sums, turns[::2], turns[1::2]), np.searchsorted(turns[::2], begins)


def shingle_hashes(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words of every text in order, and where
    each text's runs begin. A text with fewer words has one shingle of all of
    them, a text without words none."""
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    out = np.full(max(0, len(words) - width + 1), width, dtype=U)
    for k in range(width):
        out = mix(out * U(0xA0761D6478BD642F) + words[k : k + len(out)])
    inside = np.arange(len(words)) < np.repeat(begins[1:] - width + 1, counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short) == 0:
        return out[inside[: len(out)]], np.cumsum(np.r_[0, sizes])
    whole = np.zeros(len(words), dtype=U)
    whole[: len(out)] = out
    for i in short:
        value = np.full(1, counts[i], dtype=U)
        for k in range(begins[i], begins[i + 1]):
            value = mix(value * U(0xA0761D6478BD642F) + words[k : k + 1])
        whole[begins[i]], inside[begins[i]] = value[0], True
    return whole[inside], np.cumsum(np.r_[0, sizes])


def _halves(shingles: np.ndarray) -> np.ndarray:
    return ((shingles ^ (shingles << U(17))) >> U(32)).astype(np.uint32)


def seeded_min_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value over one text's shingles of the hash function that each
    seed determines."""
    factors, shifts = (seeds >> U(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    return (_halves(shingles) * factors[:, None] + shifts[:, None]).min(axis=1).astype(U)


def min_hashes(shingles: np.ndarray, begins: np.ndarray, functions: int) -> np.ndarray:
    """Per text the smallest value of each of `functions` hash functions over
    its shingles, as 31-bit integers; texts without shingles get zeros."""
    filled = np.flatnonzero(np.diff(begins))
    out = np.zeros((len(begins) - 1, functions), dtype=np.int32)
    if len(filled):
        base = _halves(shingles)
        for k in range(functions):
            factor = np.uint32((2 * k + 1) * 0x9E3779B1 % 2**32)
            least = np.minimum.reduceat(base * factor + np.uint32(k * 0x85EBCA6B % 2**32), begins[filled])
            out[filled, k] = (least & np.uint32(0x7FFFFFFF)).astype(np.int32)
    return out
