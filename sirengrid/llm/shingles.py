"""Hashes of words and of word shingles for a whole Arrow column at once.

Words are runs of characters other than ASCII white space.  All functions work
on flat numpy arrays in which every word or shingle carries the number of its
row, so that short texts cost no more Python steps than long ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    powers = np.full(size, _BASE, dtype=np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    return np.cumprod(powers), np.cumprod(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after the other, and where each row starts; the end comes last."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return raw, (offsets - offsets[0]).astype(np.int64)


def not_space(raw: np.ndarray) -> np.ndarray:
    return (raw != 32) & ((raw < 9) | (raw > 13))


def word_bounds(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``True`` that don't cross a row's edge."""
    edge = np.zeros(len(word) + 1, dtype=bool)
    edge[offsets] = True
    first = word & edge[:-1]
    first[1:] |= word[1:] & ~word[:-1]
    last = word & edge[1:]
    last[:-1] |= word[:-1] & ~word[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the row that it stands in.  A null has no words."""
    raw, offsets = column_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts, ends = word_bounds(not_space(raw), offsets)
    return hash_runs(raw, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def hash_runs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    powers, inverse = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(words: np.ndarray, rows: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and its row.  A shorter text is one shingle."""
    if not len(words):
        return words, rows
    counts = np.bincount(rows)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(words)) - starts[rows]
    begins = (place + width <= counts[rows]) | (place == 0)
    padded, row_of = np.append(words, np.zeros(width, np.uint64)), np.append(rows, np.full(width, -1))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        own = row_of[k : k + len(words)] == rows
        total = total * np.uint64(_BASE) + np.where(own, padded[k : k + len(words)], np.uint64(0))
    return mix(total[begins]), rows[begins]


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct hashes in order, with their rows and how often they occur.

    Sorts single numbers, the row above the hash's upper 48 bits; so hashes lose
    their lower 16 bits, and there may be 65,536 rows at most.
    """
    low = np.uint64(16)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> low))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    found = keys[starts]
    return found << low, (found >> np.uint64(48)).astype(np.int64), np.diff(np.append(starts, len(keys)))
