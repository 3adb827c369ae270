"""Repeated passages inside a document, found with a suffix array over its words.

The suffixes of a text are sorted by prefix doubling, for many texts at a time. The
longest common prefixes of neighbours in that order form nested intervals, one for
each maximal repeated passage; the deepest interval around a suffix gives the longest
passage that starts there and occurs again. The union of all those spans says how much
of the text is repetition, whatever the passages' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.llm import text as tx

#: Characters that prose seldom has.
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
NOT_NEWLINE = np.arange(256) != 0x0A

REPORT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_words bigint, longest_repeat bigint, spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """A text is kept with at least ``min_words`` words and no more repetition than this.

    ``window_percent``: words in windows of ``window`` words that occur again, of all words.
    ``covered_percent``: words in repeated passages of ``min_repeat`` words or more.
    ``longest``: words of the longest passage that occurs again.
    """

    min_words: int = 10
    window: int = 5
    window_percent: int = 20
    min_repeat: int = 4
    covered_percent: int = 30
    longest: int = 100


def repeat_lengths(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word: the length of the longest passage from there that occurs again in its text."""
    n = len(hashes)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(first[1:], counts)
    keys = tx.mix(hashes + tx.mix(text.astype(np.uint64) + np.uint64(1)))  # words of two texts never match
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1

    def regroup(slots: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Rank the suffixes at sorted ``places`` by their group's first slot; return the slots of groups of two or more."""
        new = np.concatenate([[True], values[1:] != values[:-1]])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(values)))
        rank[places] = np.repeat(slots[heads], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    shared = regroup(np.arange(n), order, keys[order])
    levels = [rank.copy()]
    length = 1
    while len(shared):
        places = order[shared]
        after = places + length
        follow = np.where(after < ends[places], rank[np.minimum(after, n)], -1)
        values = rank[places] * (n + 1) + follow + 1
        by = np.argsort(values, kind="stable")
        order[shared] = places[by]
        shared = regroup(shared, places[by], values[by])
        levels.append(rank.copy())
        length *= 2

    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    left, right = order[pairs].copy(), order[pairs + 1].copy()
    common = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][left] == levels[k][right]
        common[same] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    np.maximum.at(out, order[pairs], common)
    np.maximum.at(out, order[pairs + 1], common)
    return out


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges)[:-1] > 0


def _duplicate_lines(texts: pa.Array, words: tx.Words) -> np.ndarray:
    lines = tx.segment(texts, NOT_NEWLINE)
    text = np.repeat(np.arange(len(texts)), lines.counts)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text, keys = text[filled], tx.word_hashes(lines)[filled]
    order = np.lexsort((keys, text))
    again = (text[order][1:] == text[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(texts))


def report(texts: pa.Array, window: int, min_repeat: int) -> pa.Array:
    """The report of each text; see ``repetition_report``."""
    words = tx.segment(texts)
    lengths = repeat_lengths(tx.word_hashes(words), words.first)
    n = len(lengths)
    at = np.flatnonzero(lengths >= window)
    windows = _covered(at, np.full(len(at), window), n)
    at = np.flatnonzero(lengths >= min_repeat)
    covered = _covered(at, lengths[at], n)

    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    in_words = (words.data & 0xC0) != 0x80
    in_words &= tx.NOT_SPACE[words.data]

    heads = np.zeros(n, bool)
    heads[words.first[:-1][words.counts > 0]] = True
    begins = np.flatnonzero(covered & (heads | ~np.concatenate([[False], covered[:-1]]))) if n else np.zeros(0, np.int64)
    stops = np.flatnonzero(covered & np.concatenate([heads[1:] | ~covered[1:], [True]])) if n else begins
    spans = pa.StructArray.from_arrays(
        [pa.array(chars[words.starts[begins]]), pa.array(chars[words.ends[stops]])], ["start", "end"]
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(texts)), words.counts), lengths)
    columns = {
        "n_words": words.counts,
        "word_chars": tx.sums(in_words, words.offsets),
        "n_symbols": tx.sums(SYMBOLS[words.data], words.offsets),
        "n_dup_lines": _duplicate_lines(texts, words),
        "n_repeat_words": tx.sums(windows, words.first),
        "covered_words": tx.sums(covered, words.first),
        "longest_repeat": longest,
        "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), spans),
    }
    arrays = [v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for v in columns.values()]
    return pa.StructArray.from_arrays(arrays, list(columns))


def repetition_report(text: Column | str, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """A struct of counts for a text: words, symbols, repeated lines and repeated passages.

    ``covered_words``: words in any passage of ``limits.min_repeat`` words or more that
    occurs twice or more; ``spans``: where those lie, in characters; ``longest_repeat``: words
    of the longest repeated passage, which may overlap itself. All are 0 for a null or
    empty text.
    """
    window, least = limits.window, limits.min_repeat

    @F.arrow_udf(REPORT_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = [report(part, window, least) for _, part in tx.slices(texts)]
            yield pa.concat_arrays(done) if done else report(texts, window, least)

    return run(F.col(text) if isinstance(text, str) else text)


def base_failed(report: str, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether a text is too short or has too many words in repeated windows."""
    n = F.col(f"{report}.n_words")
    return (n < limits.min_words) | (100 * F.col(f"{report}.n_repeat_words") > limits.window_percent * n)


def too_repetitive(report: str, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """Whether repeated passages cover too much of a text, or one of them is too long."""
    covered, n = F.col(f"{report}.covered_words"), F.col(f"{report}.n_words")
    return (100 * covered > limits.covered_percent * n) | (F.col(f"{report}.longest_repeat") > limits.longest)


def without_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents within all limits, with the columns they came with. Texts without words go."""
    out = "__repetition"
    found = docs.withColumn(out, repetition_report("text", limits))
    return found.where(~base_failed(out, limits) & ~too_repetitive(out, limits)).select(*docs.columns)
