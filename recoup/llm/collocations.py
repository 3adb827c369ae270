"""Phrases whose words keep company: counts of all phrases, and how much more often than by chance they occur.

Every word of the corpus starts a suffix. Suffixes are dealt over tasks by ranges of their
leading words, and each task orders its own with a multikey quicksort that splits three ways:
words less than, equal to and greater than a pivot. The equal part holds all suffixes that
begin with one phrase, so its size is the phrase's count; it is split further by the next
word. A part of fewer than the wanted number of suffixes is abandoned unsorted.

Words and pairs of words are counted first. A suffix ends where its next pair is too rare for
any phrase, known from a bitmap of fixed size, and equal suffixes of a batch of texts are one.
Ranges are cut anywhere, also among suffixes that begin with one very common phrase. A phrase
that lies across two ranges touches an end of both, is never abandoned there, and its parts
are added up.

Counts and suffixes travel packed, many to a row, as rows of their own would cost far more than
the work on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recoup.llm import text as tx
from recoup.session import ensure_checkpoint_dir

_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_ENDS & ~np.isin(np.arange(256), [0x20, 0x09])
#: Bits of the map of frequent words and pairs.
MAP_BITS = 1 << 25


@dataclass(frozen=True)
class Collocations:
    """Phrases of 2 to ``words`` words that occur ``least`` times or more.

    One is left out if a longer phrase around it has ``absorbed`` percent of its count.
    ``rows``: suffixes in one range, about. The driver keeps 20 sampled suffixes for each range.
    """

    words: int = 5
    least: int = 100
    absorbed: int = 100
    top: int = 2000
    rows: int = 500_000


def _joined(words: tx.Words) -> np.ndarray:
    """Whether each word but the last lies in one piece of text with the next."""
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data], dtype=np.int32)])
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    return (text[1:] == text[:-1]) & (ends[words.starts[1:]] == ends[words.ends[:-1]])


def _pairs(keys: np.ndarray) -> np.ndarray:
    """A hash of every word with the next."""
    return tx.mix(keys[:-1] * np.uint64(3) + keys[1:])


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tx.Words, np.ndarray, pa.Array, np.ndarray]]:
    """Words of slices of texts; each word's language number, the languages, and a hash of both."""
    for batch in batches:
        for at, part in tx.slices(batch.column(1)):
            langs = batch.column(0).slice(at, len(part)).dictionary_encode()
            words = tx.segment(part, _IN_WORD, lower=True)
            lang = np.repeat(langs.indices.to_numpy(), words.counts)
            seeds = np.array([_seed(x) for x in langs.dictionary.to_pylist()], np.uint64)
            yield words, lang, langs.dictionary, tx.mix(tx.word_hashes(words) ^ seeds[lang])


def _pack(values: np.ndarray) -> bytes:
    """Values byte by byte, all lowest bytes first, so that those that are 0 take no room once compressed."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _joint(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(x, kind) for x in column.to_pylist()])


def _rising(column: pa.ChunkedArray) -> np.ndarray:
    """Sorted keys that were packed as steps."""
    return np.concatenate([np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in column.to_pylist()])


def _chains(keys: np.ndarray, joined: np.ndarray, size: int) -> np.ndarray:
    """Row k: the word k places on from each word, 0 if some pair on the way is not ``joined``."""
    found = np.zeros((size, len(keys)), np.uint64)
    found[0] = keys
    there = np.ones(len(keys), bool)
    for k in range(1, min(size, len(keys))):
        there = there[:-1] & joined[k - 1 :]
        found[k, : len(keys) - k] = np.where(there, keys[k:], np.uint64(0))
    return found


def _ordered(chains: np.ndarray) -> np.ndarray:
    """Suffixes (columns) as byte strings that sort by their words."""
    return np.ascontiguousarray(chains.T.astype(">u8")).view(f"S{8 * len(chains)}").ravel()


def frequent_parts(docs: DataFrame, how: Collocations) -> DataFrame:
    """Counts of all words, pairs of words and languages' words that reach ``how.least``, packed.

    A row has ``keys``, ``counts`` and ``map``, a part of the bitmap of all keys. Rows of ``route`` -1 have a
    sample of suffixes in ``keys``, from which their ranges are cut. ``docs``: ``lang``, ``text``.
    """
    bits = min((4 * docs.rdd.getNumPartitions()).bit_length(), 20)  # in proportion to the corpus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, langs, keys in _words(batches):
            joined = _joined(words)
            seeds = np.array([_seed(x) for x in langs.to_pylist()], np.uint64)
            parts = [np.unique(keys, return_counts=True), np.unique(_pairs(keys)[joined], return_counts=True), (seeds, np.bincount(lang, minlength=len(langs)))]
            every, n = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            order = np.argsort(every)
            every, n = every[order], n[order]
            route = every >> np.uint64(64 - bits)
            bounds = np.append(np.flatnonzero(np.append(True, route[1:] != route[:-1])), len(every)) if len(every) else np.zeros(1, np.int64)
            routes = pa.array(route[bounds[:-1]].astype(np.int32))
            spans = list(zip(bounds[:-1], bounds[1:], strict=True))
            steps = [_pack(np.diff(every[a:b], prepend=np.uint64(0))) for a, b in spans]
            counts = [_pack(n[a:b].astype(np.int64)) for a, b in spans]
            yield pa.RecordBatch.from_arrays([routes, pa.array(steps, pa.binary()), pa.array(counts, pa.binary())], ["route", "keys", "counts"])
            step = max(1, how.rows // 20)
            some = _chains(keys, joined, how.words)[:, int(keys[0]) % step :: step] if len(keys) else np.zeros((1, 0), np.uint64)
            if some.size:
                yield pa.RecordBatch.from_pydict({"route": pa.array([-1], pa.int32()), "keys": [some.T.tobytes()], "counts": [b""]})

    def add(table: pa.Table) -> pa.Table:
        if table["route"][0].as_py() < 0:
            return pa.table({"route": table["route"].slice(0, 1), "keys": [b"".join(table["keys"].to_pylist())], "counts": [b""], "map": [b""]})
        keys = _rising(table["keys"])
        order = np.argsort(keys)
        keys, n = keys[order], _joint(table["counts"], np.int64)[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(n, first)
        keys, n = keys[first][n >= how.least], n[n >= how.least]
        own = np.zeros(MAP_BITS >> bits, np.uint8)
        own[_place(keys) % len(own)] = 1
        return pa.table({"route": table["route"].slice(0, 1), "keys": [keys.tobytes()], "counts": [n.tobytes()], "map": [np.packbits(own).tobytes()]})

    found = docs.mapInArrow(count, "route int, keys binary, counts binary")
    return found.groupBy("route").applyInArrow(add, "route int, keys binary, counts binary, map binary")


def _place(keys: np.ndarray) -> np.ndarray:
    """The bit of each key in the map; keys of one route lie side by side."""
    return (keys >> np.uint64(65 - MAP_BITS.bit_length())).astype(np.int64)


def suffixes(docs: DataFrame, frequent: np.ndarray, ranges: np.ndarray, size: int) -> DataFrame:
    """Suffixes that begin with a ``frequent`` pair, cut at ``size`` words, packed by range.

    ``codes`` number a suffix's words among ``words``, from 1, with 0 for none; ``keys`` and ``langs`` are those of the words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, langs, keys in _words(batches):
            place = _place(_pairs(keys))
            known = (frequent[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            chains = _chains(keys, known & _joined(words), size)
            at = np.flatnonzero(chains[1]) if size > 1 and len(keys) else np.zeros(0, np.int64)
            if not len(at):
                continue
            found, which, counts = np.unique(_ordered(chains[:, at]), return_index=True, return_counts=True)
            at = at[which]
            route = np.searchsorted(ranges, found, side="right")
            bounds = np.append(np.flatnonzero(np.append(True, route[1:] != route[:-1])), len(at))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = chains[:, at[a:b]]
                used, codes = np.unique(own, return_inverse=True)
                there = own.ravel() > 0
                where = np.zeros(len(used), np.int64)
                where[codes.ravel()[there]] = (at[a:b] + np.arange(size)[:, None]).ravel()[there]
                none = int(used[0] == 0)
                where = where[none:]
                yield pa.RecordBatch.from_arrays([
                    pa.array([route[a]], pa.int32()), pa.array([used[none:].tobytes()]),
                    pa.array([_pack((codes.reshape(size, -1) + 1 - none).astype(np.int32).ravel())]), pa.array([_pack(counts[a:b])]),
                    pa.ListArray.from_arrays([0, len(where)], tx.strings(words, where)), pa.ListArray.from_arrays([0, len(where)], langs.take(pa.array(lang[where]))),
                ], ["route", "keys", "codes", "counts", "words", "langs"])

    return docs.mapInArrow(run, "route int, keys binary, codes binary, counts binary, words array<string>, langs array<string>")


def frequent_prefixes(codes: np.ndarray, counts: np.ndarray, least: int, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Multikey quicksort of rows (columns of ``codes``, -1 for no word) that stops at rare ones.

    Returns a row that begins with the prefix, the prefix's length and its count, for all
    prefixes that ``least`` rows begin with, or any row marked in ``ends``.
    """
    found = []
    todo = [(np.arange(codes.shape[1]), 0)] if codes.shape[1] else []
    while todo:
        rows, depth = todo.pop()
        key = codes[depth, rows]
        pivot = key[len(key) // 2]
        for part in (rows[key < pivot], rows[key > pivot]):
            if counts[part].sum() >= least or ends[part].any():
                todo.append((part, depth))
        same = rows[key == pivot]
        n = int(counts[same].sum())
        if pivot >= 0 and (n >= least or ends[same].any()):
            found.append((int(same[0]), depth + 1, n))
            if depth + 1 < len(codes):
                todo.append((same, depth + 1))
    return found


def _outermost(codes: np.ndarray) -> np.ndarray:
    """Marks the first and the last row in order."""
    marked = np.zeros(codes.shape[1], bool)
    for pick in (np.min, np.max):
        rows = np.arange(codes.shape[1])
        for column in codes:
            rows = rows[column[rows] == pick(column[rows])]
        marked[rows[0]] = True
    return marked


def phrase_counts(found: DataFrame, how: Collocations) -> DataFrame:
    """``lang``, ``words``, their ``keys``, and the count ``a`` of all phrases that begin ``how.least`` of the ``suffixes``."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        used, which = np.unique(np.concatenate(keys), return_index=True)
        codes = []
        for own, packed in zip(keys, table["codes"].to_pylist(), strict=True):
            number = np.append(-1, np.searchsorted(used, own)).astype(np.int32)
            codes.append(number[_unpack(packed, np.int32).reshape(how.words, -1)])
        codes = np.concatenate(codes, axis=1)
        prefixes = frequent_prefixes(codes, _joint(table["counts"], np.int64), how.least, _outermost(codes))
        prefixes = [p for p in prefixes if p[1] > 1]
        names = [pa.concat_arrays([c.values for c in table[n].chunks]).take(pa.array(which)).to_pylist() for n in ("words", "langs")]
        rows = [codes[:depth, row] for row, depth, _ in prefixes]
        return pa.table({
            "lang": pa.array([names[1][r[0]] for r in rows], pa.string()), "words": pa.array([[names[0][c] for c in r] for r in rows], pa.list_(pa.string())),
            "keys": pa.array([used[r].view(np.int64) for r in rows], pa.list_(pa.int64())), "n": pa.array([p[2] for p in prefixes], pa.int64()),
        })

    parts = found.groupBy("route").applyInArrow(run, "lang string, words array<string>, keys array<bigint>, n bigint")
    return parts.groupBy("lang", "words", "keys").agg(F.sum("n").alias("a")).where(F.col("a") >= how.least)


def named_counts(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``a`` of the words of all ``phrases``; for a null word, of all words of the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)), pa.array(np.frombuffer(n, np.int64))], ["key", "a"])

    @F.arrow_udf("bigint")
    def seed(langs: pa.Array) -> pa.Array:
        return pa.array(np.array([_seed(x) for x in langs.to_pylist()], np.uint64).view(np.int64))

    single = phrases.select("lang", F.explode(F.arrays_zip("keys", "words")).alias("x")).select("lang", F.col("x.words").alias("word"), F.col("x.keys").alias("key"))
    whole = phrases.select("lang").distinct().select("lang", F.lit(None).cast("string").alias("word"), seed("lang").alias("key"))
    every = counts.where("route >= 0").select("keys", "counts").mapInArrow(run, "key bigint, a bigint")
    return single.distinct().unionByName(whole).join(every, "key").select("lang", "word", "a")


def scored_phrases(words: DataFrame, phrases: DataFrame, how: Collocations) -> DataFrame:
    """The best phrases of each language with their score at the weakest cut.

    ``words``: those of ``named_counts``; ``phrases``: those of ``phrase_counts``.
    """
    text = lambda x: F.array_join(x, " ")
    exact = lambda x: F.col(x).cast("decimal(19,0)")
    total = words.where("word is null").select("lang", F.col("a").alias("n"))
    known = words.where("word is not null").select("lang", F.col("word").alias("phrase"), "a")
    known = known.unionByName(phrases.select("lang", text("words").alias("phrase"), "a"))

    k, size = F.col("k"), F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", text("words").alias("phrase"), "a", "k", text(F.slice("words", F.lit(1), k)).alias("left"), text(F.slice("words", k + 1, size - k)).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang")
    cuts = cuts.withColumn("above", exact("a") * exact("n") * 1000).withColumn("below", exact("l") * exact("r"))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    # If a longer phrase absorbs this one, so does one that is longer by a single word.
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    around = phrases.where(size > 2).select("lang", inner.alias("words"), F.col("a").alias("longer"))
    around = around.groupBy("lang", text("words").alias("phrase")).agg(F.max("longer").alias("longer"))
    free = F.coalesce(F.col("longer") * 100 < F.col("a") * how.absorbed, F.lit(True))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(around, ["lang", "phrase"], "left").where(free).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= how.top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, how: Collocations = Collocations(), lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of each language that occur together most beyond chance.

    Letters A to Z count as small ones. A phrase lies between marks of punctuation or ends
    of lines. Its score is 1000 times its count over that expected if its two parts were
    independent, at the cut where this is least, rounded down. A null language is
    ``und``; null and empty texts have no words; repeated rows count again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = frequent_parts(texts, how).checkpoint()
    frequent = np.zeros(MAP_BITS // 8, np.uint8)
    for row in counts.where("route >= 0").select("route", "map").collect():  # together no more than the bitmap
        part = np.frombuffer(row["map"], np.uint8)
        frequent[row["route"] * len(part) :][: len(part)] = part
    sample = [np.frombuffer(r["keys"], np.uint64).reshape(-1, how.words).T for r in counts.where("route < 0").select("keys").collect()]
    ranges = np.unique(np.sort(_ordered(sample[0]))[::20]) if sample else np.zeros(0, f"S{8 * how.words}")
    found = suffixes(texts, frequent, ranges, how.words)
    phrases = phrase_counts(found, how).checkpoint()
    return scored_phrases(named_counts(counts, phrases), phrases, how)
