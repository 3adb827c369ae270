"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds a Bloom filter for every language: bit l of a slot belongs to
language l. A look-up ANDs the masks at an n-gram's slots, which gives all languages that
contain it at once. For each text the set bits are counted by language and corrected for
the false positives that a filter of that fill must give; the highest count decides.

A language contains an n-gram that makes up at least ``least_share`` of its learned text,
so a filter holds at most ``1 / least_share`` n-grams, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.llm import text as tx
from recoup.llm.decontamination import WORD_BYTES

LETTERS = WORD_BYTES & ~np.isin(np.arange(256), [ord(c) for c in "0123456789"])
ASCII_LETTERS = LETTERS & (np.arange(256) < 0x80)


@dataclass(frozen=True)
class LanguageTraining:
    """``sample``: about how many texts of each language are learned from at most."""

    sample: int = 2000
    ngram: int = 4
    least_share: float = 1e-5
    bits: int = 20
    hashes: int = 2


@dataclass
class LanguageFilters:
    """The languages, from the most frequent, and the masks: 64 languages to a row."""

    languages: list[str]
    masks: np.ndarray
    ngram: int
    hashes: int

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        """The table slots of each n-gram, from double hashing."""
        bits = int(self.masks.shape[1]).bit_length() - 1
        step = (grams * np.uint32(0x9E3779B1)) | np.uint32(1)
        return [(grams + np.uint32(k) * step) >> np.uint32(32 - bits) for k in range(self.hashes)]

    def rates(self) -> np.ndarray:
        """How often each language's filter holds an n-gram that was never put in."""
        fill = [np.mean((self.masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(self.languages))]
        return np.array(fill) ** self.hashes

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Corrected numbers of n-grams of each text (rows) that each language contains."""
        grams, first = tx.char_ngrams(tx.segment(texts, LETTERS, lower=True), self.ngram)
        slots = self.slots(grams)
        out = np.zeros((len(texts), len(self.languages)))
        rates, total = self.rates(), np.diff(first)
        for row, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for s in slots[1:]:
                found &= masks[s]
            for k in range(64 * row, min(64 * row + 64, len(self.languages))):
                hits = tx.sums((found >> np.uint64(k % 64)) & np.uint64(1), first)
                out[:, k] = np.maximum(0, (hits - total * rates[k]) / (1 - rates[k])) if rates[k] < 1 else 0
        return out


def build_filters(languages: list[str], grams: list[np.ndarray], how: LanguageTraining) -> LanguageFilters:
    filters = LanguageFilters(languages, np.zeros((-(-len(languages) // 64), 1 << how.bits), np.uint64), how.ngram, how.hashes)
    for k, own in enumerate(grams):
        for slots in filters.slots(own.astype(np.uint32)):
            filters.masks[k // 64][slots] |= np.uint64(1 << (k % 64))
    return filters


def fit_languages(docs: DataFrame, how: LanguageTraining = LanguageTraining()) -> LanguageFilters:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``; rows without a text or a language don't count.

    Of a language with more than ``how.sample`` texts, a share is taken by the hash of the id.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    languages = [r["lang"] for r in sorted(sizes.collect(), key=lambda r: (-r["n"], r["lang"]))]
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.join(F.broadcast(sizes), "lang").where(fold * F.col("n") < how.sample).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: k for k, name in enumerate(languages)}
        found: np.ndarray | None = None
        counts = np.zeros(0, np.int64)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for at, part in tx.slices(batch.column(1)):
                grams, first = tx.char_ngrams(tx.segment(part, LETTERS, lower=True), how.ngram)
                owner = np.repeat([number[x] for x in names[at : at + len(part)]], np.diff(first)).astype(np.uint64)
                new, n = np.unique((owner << np.uint64(32)) | grams, return_counts=True)
                if found is not None:
                    new, place = np.unique(np.concatenate([found, new]), return_inverse=True)
                    n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
                found, counts = new, n
        if found is not None:
            keys = [pa.array((found >> np.uint64(32)).astype(np.int32)), pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(counts)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(run, "lang int, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = F.sum("n").alias("total")
    sums = {r["lang"]: r["total"] for r in grams.groupBy("lang").agg(total).collect()}
    least = F.lit(0.0)
    for k, n in sums.items():
        least = F.when(F.col("lang") == k, n * how.least_share).otherwise(least)
    common = grams.where(F.col("n") >= least).select("lang", "gram").toPandas()
    own = [common["gram"][common["lang"] == k].to_numpy(np.int64) for k in range(len(languages))]
    return build_filters(languages, own, how)


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = tx.utf8(texts)
    found = tx.sums(ASCII_LETTERS[data], offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def language_of(text: Column | str, filters: LanguageFilters) -> Column:
    """A struct of the language and a score from 0 to 1: the best count's part of the two best.

    A text that is null or has no letter is ``und`` with score 0. One whose n-grams no
    language contains gets the most frequent language with score 0; of equal counts the
    more frequent language wins.
    """

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*filters.languages, "und"], object)
        for texts in batches:
            langs, scores = [np.zeros(0, object)], [np.zeros(0)]
            for _, part in tx.slices(texts):
                known = _has_letter(part) & bool(filters.languages)
                counts = np.pad(filters.counts(part), ((0, 0), (0, 2)))
                best = np.argmax(counts, axis=1)
                top = np.sort(counts, axis=1)[:, -2:]
                langs.append(names[np.where(known, np.minimum(best, len(names) - 1), len(names) - 1)])
                scores.append(np.where(known & (top[:, 1] > 0), top[:, 1] / np.maximum(top.sum(axis=1), 1e-9), 0.0))
            arrays = [pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))]
            yield pa.StructArray.from_arrays(arrays, ["lang", "score"])

    return run(F.col(text) if isinstance(text, str) else text)
