"""Words of Arrow string batches, found and hashed with numpy on the UTF-8 bytes.

A word is a maximal run of bytes of one class. Every byte of a character beyond
ASCII is 0x80 or more, so a class that treats those alike never cuts a character.
All functions take whole texts; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII capitals become small letters, other bytes stay.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data``, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of whole texts of about ``max_bytes``; one longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offset where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def segment(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = np.diff(offsets) > 0
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(29))
    x = x * _BASE
    return x ^ (x >> np.uint64(32))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs that begin at ``first[i]`` and end before ``first[i + 1]``; 0 where empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every batch."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    at = np.cumsum(lengths) - lengths
    room = 1 << int(lengths.max() - 1).bit_length()
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    spans = np.arange(len(place)) + np.repeat(words.starts - at, lengths)
    terms = (words.data[spans].astype(np.uint64) + np.uint64(1)) * _powers(room)[place]
    return mix(np.add.reduceat(terms, at) + lengths.astype(np.uint64))


def strings(words: Words, which: np.ndarray) -> pa.Array:
    """The words of the given numbers, as text."""
    lengths = words.ends[which] - words.starts[which]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    spans = np.arange(offsets[-1]) + np.repeat(words.starts[which] - offsets[:-1], lengths)
    data = pa.py_buffer(np.ascontiguousarray(words.data[spans]))
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), data).cast(pa.string())


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's begin.

    A text of fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    end = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(start), np.uint64)
    for k in range(size):
        term = padded[start + k]
        if k:
            term = np.where(start + k < end, term, np.uint64(0))
        out = out * _BASE + term
    return mix(out), begin


def char_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) of all runs of ``size`` bytes with at most a word's edge at either end.

    A byte beside a word counts as a space. The second array holds the offset where each
    text's runs begin, one more at the end.
    """
    n = len(words.data)
    inside = np.zeros(n + size, bool)
    lengths = words.ends - words.starts
    edges = np.zeros(n + 1, np.int8)
    np.add.at(edges, words.starts, 1)
    np.add.at(edges, words.ends, -1)
    inside[:n] = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = np.where(inside, np.concatenate([words.data, np.zeros(size, np.uint8)]), 0x20).astype(np.uint32)
    value = np.full(n, size, np.uint32)
    whole = np.ones(n, bool)
    for k in range(size):
        value *= np.uint32(0x01000193)
        value ^= data[k : k + n]
        if 0 < k < size - 1:
            whole &= inside[k : k + n]
    if size > 1 and len(lengths):
        # Two words of touching texts are no run.
        for k in range(1, size):
            cut = words.offsets[1:-1] - k
            whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    value = value[at]
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x2C1B3C6D)
    value ^= value >> np.uint32(13)
    return value, np.searchsorted(at, words.offsets)


def held_out_expression(id_col: str, folds: int = 5) -> str:
    """SQL that is true for the fold of rows that no model learns from."""
    return f"pmod(crc32(cast({id_col} as string)), {folds}) = 0"
