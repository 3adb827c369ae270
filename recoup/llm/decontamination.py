"""Benchmark passages in a corpus, found with one Aho-Corasick automaton.

Test items are normalised to lower-case words, cut into windows of consecutive words
and put into one automaton. Every document is normalised the same way and scanned
once, whatever the number of windows. A hit is mapped back to character offsets of the
original text, so that a passage can be shown or cut out.

The automaton reads numbers of words instead of letters and is built once in every Python
worker. It takes about 400 MB for a million words of test items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.llm import text as tx

#: Letters, digits and everything beyond ASCII.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Small letters for ASCII capitals, a space for whatever is in no word.
_TABLE = bytes(int(tx.LOWER[b]) if WORD_BYTES[b] else 0x20 for b in range(256))

_SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])
FOUND_TYPE = (
    "n_words bigint, spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, "
    "items array<string>"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, str], ...], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """The items' words with their numbers, and all windows of ``window`` words; a shorter item is one window."""
    numbers: dict[bytes, int] = {}
    built = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for name, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words_of(text))
        size, own = min(window, len(words)), frozenset([name])
        for i in range(len(words) - size + 1 if words else 0):
            key = words[i : i + size]
            names = built.get(key, (size, own))[1]
            if names is own:
                built.add_word(key, (size, own))
            elif isinstance(names, set):
                names.add(name)
            else:
                built.add_word(key, (size, {*names, name}))
    if len(built):
        built.make_automaton()
    return numbers, built


def _scan(text: bytes | None, numbers: dict[bytes, int], windows: ahocorasick.Automaton) -> dict:
    words = (text or b"").translate(_TABLE).split()
    spans, items = [], set()
    if words and len(windows):
        for last, (size, names) in windows.iter(tuple(numbers.get(w, 0) for w in words)):
            spans.append((last + 1 - size, last + 1))
            items |= names
    return {"n_words": len(words), "spans": _located(text, len(words), spans), "items": sorted(items)}


def _located(text: bytes | None, n_words: int, spans: list[tuple[int, int]]) -> list[dict]:
    """The spans' union, as runs of words with their character offsets in the original text."""
    if not spans:
        return []
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, [s for s, _ in spans], 1)
    np.add.at(edges, [e for _, e in spans], -1)
    inside = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    firsts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    found = tx.segment(pa.array([text.decode()]), WORD_BYTES)
    chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
    return [
        {"first_word": int(a), "end_word": int(b), "start": int(chars[found.starts[a]]), "end": int(chars[found.ends[b - 1]])}
        for a, b in zip(firsts, ends, strict=True)
    ]


def _scanner(items: tuple[tuple[str, str], ...], window: int):
    @F.arrow_udf(FOUND_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = automaton(items, window)
        for texts in batches:
            yield pa.array([_scan(t.as_py(), *known) for t in texts.cast(pa.binary())], _FOUND)

    return scan


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    out: str = "found",
) -> DataFrame:
    """Add a struct ``out``: the text's word count, the benchmark passages in it and their items.

    ``spans`` holds maximal runs of words that lie in an occurrence of any window, by
    word number and by character offset; ``items`` the sorted ids of the items found.
    A null or empty text has no words and no spans; an item without words is never
    found; an item without an id is searched for and named ``""``. Repeated items
    count once. Other columns stay as they are, but for one named ``out``, which is replaced.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(item_text_col).alias("text")
    ).where("text is not null")
    return docs.withColumn(out, _scanner(tuple((r["name"], r["text"]) for r in items.collect()), window)(F.col(text_col)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns they came with."""
    out = "__benchmark_found"
    return find_benchmark_text(docs, benchmark, window, out=out).where(F.size(f"{out}.spans") == 0).select(*docs.columns)
