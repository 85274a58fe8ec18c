"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A text column is one run of UTF-8 bytes with offsets, so words of many texts
are found and hashed at once instead of text by text. Work arrays are a small
multiple of the bytes in hand, therefore callers walk a batch in slices of
bounded size (`text_slices`) and long texts are hashed span by span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one slice or one span of words holds, if a single text or word isn't longer.
SPAN_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_codes() -> np.ndarray:
    """A random value for each byte; 0 for ASCII white space, and A-Z as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    codes[65:91] = codes[97:123]
    codes[[32, *range(9, 14)]] = 0
    return codes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd factor and of its inverse modulo 2^64."""
    factor = int(_FACTOR)
    inverse = pow(factor, -1, 1 << 64)
    up, down = (np.full(n, np.uint64(f)) for f in (factor, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins (and the last ends); nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SPAN_BYTES, rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most `rows` rows whose texts have at most `limit` bytes, or of one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = min(begin + rows, max(begin + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield batch.slice(begin, end - begin)
        begin = end


def word_starts(data: np.ndarray, at: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and for each text (and the end) the number of words before it.

    `in_word` says for each byte value whether it belongs to a word.
    """
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, at)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (between ASCII white space, A-Z as a-z) and the words before each text."""
    codes = byte_codes()
    data, at = text_bytes(texts)
    starts, firsts = word_starts(data, at, codes != 0)
    out = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        base = starts[begin]
        end = max(begin + 1, int(np.searchsorted(starts, base + SPAN_BYTES)))
        stop = starts[end] if end < len(starts) else len(data)
        up, down = _powers(1 << int(max(stop - base, SPAN_BYTES) - 1).bit_length())
        own = starts[begin:end] - base
        # White space adds 0, so a word's sum may run up to the next word.
        sums = np.add.reduceat(codes[data[base:stop]] * up[: stop - base], own)
        out[begin:end] = mix(sums * down[own])
        begin = end
    return out, firsts


def hash_runs(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words inside a text, and the runs before each text.

    A text with fewer words, but not none, has one run: all of them.
    """
    factors = mix(np.arange(1, length + 1, dtype=np.uint64))
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(length):
        runs += padded[j: j + len(words)] * factors[j]
    counts = np.diff(firsts)
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        runs[firsts[i]] = (words[firsts[i]: firsts[i + 1]] * factors[: counts[i]]).sum()
    own = np.minimum(counts, np.maximum(counts - length + 1, 1))
    last = np.repeat(firsts[:-1] + own, counts)
    return mix(runs[np.arange(len(words)) < last]), np.concatenate([[0], np.cumsum(own)])
