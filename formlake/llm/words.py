"""Words of whole Arrow batches at numpy speed.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return). Texts are UTF-8, in which those bytes stand only for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time (a single longer text is worked on alone).
CHUNK = 2 << 20
#: Bytes hashed at a time.
SEGMENT = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, end row, bytes, offsets)`` of about CHUNK bytes; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, side="right")) - 1)
        end = min(end, len(texts))
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes that ``between`` doesn't mark; none crosses from one text into the next."""
    word = ~between[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(word & ~before)
    return Words(data, starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_powers = np.zeros(0, np.uint64), np.zeros(0, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        def table(base):
            out = np.full(n, base, dtype=np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)
        _powers = table(_BASE), table(pow(_BASE, -1, 1 << 64))
    return _powers


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
    out = np.zeros(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        first = words.starts[at]
        end = max(at + 1, int(np.searchsorted(words.ends, first + SEGMENT, side="right")))
        part = words.data[first:words.ends[end - 1]]
        power, inverse = _power_tables(max(len(part) + 1, SEGMENT + 1))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * power[:len(part)], out=total[1:])
        a, b = words.starts[at:end] - first, words.ends[at:end] - first
        out[at:end] = (total[b] - total[a]) * inverse[a]
        at = end
    return mix(out)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words, by its first word.
    Runs that would cross the end of the array are left out."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[j:j + n]
    return mix(total)
