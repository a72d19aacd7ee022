"""Texts as NumPy arrays: bytes, words and word shingles of whole Arrow batches at once.

The operators that need imperative work per text run in Arrow-batched tasks. These helpers give
them every word of a batch as a 64-bit hash without making Python strings. Texts are never cut: a
batch is split between texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one step of an operator works on; a longer text is a step of its own.
STEP_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII characters that are neither letters nor digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(batch: pa.RecordBatch, column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most ``most`` bytes together."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; NULL is empty."""
    if pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
    else:
        texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(
    data: np.ndarray, bounds: np.ndarray, blanks: np.ndarray = BLANKS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a run of bytes that are not ``blanks``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = ~blanks[data]
    inside[-1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:]
    ends = inside[:-1] & (~inside[1:] | cut[1:])
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(bounds, first, side="right") - 1


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    return span_hashes(prefix_sums(data), first, last) if len(first) else np.zeros(0, np.uint64)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """What ``span_hashes`` needs to know of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of the bytes from ``first`` to ``last``, the same wherever they stand."""
    return mix((sums[last] - sums[first]) * _power(_INVERSE, len(sums))[first] + (last - first).astype(np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, STEP_BYTES), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 2 * STEP_BYTES:
            _powers[base] = known
    return known[:n]


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of one text, and the text of each.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    n = len(words)
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    counts = np.diff(np.r_[begins, n])
    left = np.repeat(counts, counts) - (np.arange(n) - np.repeat(begins, counts))
    at = np.flatnonzero((left >= size) | ((left == np.repeat(counts, counts)) & (left < size)))
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        there = left[at] > j
        total += np.where(there, words[np.minimum(at + j, n - 1)] * factors[j], np.uint64(0))
    return mix(total + np.minimum(left[at], size).astype(np.uint64)), owner[at]
