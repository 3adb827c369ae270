"""A class-based language model: words fall into classes, and classes follow one another.

The probability of a word is that of its class after the class before, times the word's
share of its class (Brown et al., 1992). Classes are found by exchange: each word in turn
moves to the class in which the likelihood of the corpus is highest.

All counts cover the whole training text. Its most frequent words are exchanged one by one.
The rest are far too many for that, and are exchanged in groups of the same ending, which
tells much of a word's kind. What a task needs of the model is so of a fixed size. The counts
of rarer words stay in a table; they join the texts that have them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recoup.llm import text as tx
from recoup.session import ensure_checkpoint_dir

#: The hash that stands for the end of a text.
END = 1

_SCORED = pa.struct([
    ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("share", pa.float64()), ("context", pa.float64()),
    ("rare", pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int64())]))),
])
_SCORED_TYPE = "n_tokens bigint, n_known bigint, share double, context double, rare array<struct<key: bigint, times: bigint>>"


@dataclass(frozen=True)
class ClassTraining:
    """``words``: the most frequent words, exchanged one by one. ``endings``: groups of all others.

    ``listed``: words whose counts every task holds. ``added``: what is added to each word's
    count. ``prior``: how many words' worth a class's overall share weighs against what was
    seen after the class before. ``tasks`` share the words of a round.
    """

    classes: int = 64
    words: int = 8192
    endings: int = 1024
    listed: int = 1 << 17
    rounds: int = 6
    added: float = 0.1
    prior: float = 20.0
    tasks: int = 24


@dataclass(frozen=True)
class ClassModel:
    """``keys`` (sorted) and ``counts`` of the listed words, and their ``units``; ``classes`` of all units.

    A unit is the end of a text (0), a word, or a group of words of one ending. ``context`` has the
    logarithms of each class's probability (column) after another (row), over the class's
    own mass, so that a word's probability is that times its count plus ``added``.
    """

    how: ClassTraining
    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    classes: np.ndarray
    context: np.ndarray
    tokens: int
    distinct: int


def _tokens(texts: pa.Array, endings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and ends of texts, the words' ending groups, and where each text's begin."""
    words = tx.segment(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    place = np.arange(len(words.starts)) + np.repeat(np.arange(len(texts)), words.counts)
    keys = np.full(first[-1], END, np.uint64)
    keys[place] = tx.word_hashes(words)
    last = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        last = last * np.uint64(256) + np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    ending = np.zeros(first[-1], np.int32)
    ending[place] = (tx.mix(last) % np.uint64(endings)).astype(np.int32)
    return keys, ending, first


def token_counts(texts: DataFrame, endings: int) -> DataFrame:
    """``key``, ``ending`` and ``n`` of every word and of the end of a text. ``texts`` has one column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in tx.slices(batch.column(0)):
                keys, ending, _ = _tokens(part, endings)
                keys, which, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ending[which]), pa.array(n)], ["key", "ending", "n"])

    found = texts.mapInArrow(run, "key bigint, ending int, n bigint")
    return found.groupBy("key").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _units(keys: np.ndarray, ending: np.ndarray, listed: np.ndarray, units: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit of each token, and its place among the listed words or -1."""
    place = np.minimum(np.searchsorted(listed, keys), max(len(listed) - 1, 0))
    there = listed[place] == keys if len(listed) else np.zeros(len(keys), bool)
    unit = np.where(there, units[place], -1) if len(listed) else np.full(len(keys), -1)
    return np.where(unit < 0, 1 + words + ending, unit), np.where(there, place, -1)


def _neighbours(texts: DataFrame, listed: np.ndarray, units: np.ndarray, how: ClassTraining) -> DataFrame:
    """A row for each unit: the units before (``side`` 0) and after (1) it in all texts, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in tx.slices(batch.column(0)):
                keys, ending, first = _tokens(part, how.endings)
                unit, _ = _units(keys, ending, listed, units, how.words)
                before = np.concatenate([[0], unit[:-1]])  # a text ends as the one before began: with unit 0
                pair, n = np.unique(before.astype(np.int64) << 32 | unit, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    pairs = texts.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    before, after = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    sides = F.array(
        F.struct(after.alias("unit"), F.lit(0).alias("side"), before.alias("other"), "n"),
        F.struct(before.alias("unit"), F.lit(1).alias("side"), after.alias("other"), "n"),
    )
    # No list is longer than twice the number of units.
    return pairs.select(F.explode(sides).alias("x")).select("x.*").groupBy("unit").agg(F.collect_list(F.struct("side", "other", "n")).alias("others"))


def _contexts(batch: pa.RecordBatch, classes: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Each unit with the counts of the classes before and after it, and how often it follows itself."""
    others = batch.column(1)
    ends, flat = others.offsets.to_numpy(), others.values
    side, other, n = (flat.field(k).to_numpy() for k in range(3))
    for unit, a, b in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:], strict=True):
        after = side[a:b] == 1
        seen, times = classes[other[a:b]], n[a:b]
        count = lambda which: np.bincount(seen[which], times[which], size)
        yield unit, count(~after), count(after), int(times[after & (other[a:b] == unit)].sum())


def transitions(neighbours: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class (column) follows another (row)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), np.int64)
        for batch in batches:
            for unit, _, after, _ in _contexts(batch, classes, size):
                total[classes[unit]] += after.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    found = neighbours.mapInArrow(run, "counts binary").collect()
    return np.sum([np.frombuffer(r["counts"], np.int64) for r in found] or [np.zeros(size * size, np.int64)], axis=0).reshape(size, size)


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(total: np.ndarray, before: np.ndarray, after: np.ndarray, itself: float) -> int:
    """Where a unit adds most to the likelihood. ``total`` and the contexts are those without the unit.

    The likelihood of a class model is the sum of n log n over the counts of class pairs,
    less that over the classes' own counts. Class 0 is kept for the end of a text.
    """
    gain = (_h(total + after) - _h(total)).sum(axis=1) + (_h(total + before[:, None]) - _h(total)).sum(axis=0)
    own = np.diag(total)
    gain += _h(own + before + after + itself) + _h(own) - _h(own + after) - _h(own + before)
    # Whatever its class, the unit stays next to the units around it, so those belong to the other classes' sums.
    for sums, n in ((total.sum(axis=1) + before, after.sum() + itself), (total.sum(axis=0) + after, before.sum() + itself)):
        gain -= _h(sums + n) - _h(sums)
    return 1 + int(np.argmax(gain[1:]))


def exchange(neighbours: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """One round: every unit moves to its best class. Tasks see each other's moves in the next round."""
    start = transitions(neighbours, classes, size).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, now = start.copy(), classes.copy()
        for batch in batches:
            moved = []
            for unit, before, after, itself in _contexts(batch, classes, size):
                old = now[unit]
                if unit:
                    before[old] -= itself
                    after[old] -= itself
                    total[old] -= after
                    total[:, old] -= before
                    total[old, old] -= itself
                    np.maximum(total, 0, out=total)
                    now[unit] = new = best_class(total, before, after, itself)
                    total[new] += after
                    total[:, new] += before
                    total[new, new] += itself
                moved.append(int(now[unit]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(moved, pa.int32())], ["unit", "class"])

    found = neighbours.mapInArrow(run, "unit int, class int").toPandas()  # a row for each unit
    classes = classes.copy()
    classes[found["unit"].to_numpy(np.int64)] = found["class"]
    return classes


def fit_classes(docs: DataFrame, counts: DataFrame, how: ClassTraining = ClassTraining(), text: str = "text") -> ClassModel:
    """Learn from all texts of ``docs``, whose ``token_counts`` are ``counts``."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("key") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = counts.where(F.col("key") != END).orderBy(F.desc("n"), "key").limit(how.listed).toPandas()
    keys = np.append(top["key"].to_numpy(np.int64), END).view(np.uint64)
    times = np.append(top["n"].to_numpy(np.int64), ends)
    ending = np.append(top["ending"].to_numpy(np.int64), 0)
    units = np.where(np.arange(len(keys)) < how.words, np.arange(len(keys)) + 1, 1 + how.words + ending)
    units[-1] = 0
    order = np.argsort(keys)
    listed, units, times = keys[order], units[order], times[order]

    texts = docs.select(text)
    path = f"{ensure_checkpoint_dir(docs.sparkSession).rstrip('/')}/neighbours-{uuid.uuid4().hex}"
    _neighbours(texts, listed, units, how).repartition(how.tasks, "unit").write.parquet(path)
    neighbours = docs.sparkSession.read.parquet(path)
    classes = np.zeros(1 + how.words + how.endings, np.int64)
    classes[1:] = 1 + np.arange(len(classes) - 1) % (how.classes - 1)
    for _ in range(how.rounds):
        classes = exchange(neighbours, classes, how.classes)

    # The mass of a class: its words' counts, with a little more for each and for one never seen.
    single = units <= how.words
    mass = np.bincount(classes[units[single]], times[single] + how.added, how.classes)
    groups = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    rest = np.zeros(how.endings)
    rest[groups["ending"].to_numpy(np.int64)] = groups["n"] + how.added * groups["words"]
    named = keys[(np.arange(len(keys)) < how.words) | (keys == END)]
    own = np.isin(keys, named)
    rest -= np.bincount(ending[own], np.append(top["n"].to_numpy(np.int64), ends)[own] + how.added, how.endings)
    grouped = classes[1 + how.words :]
    mass += np.bincount(grouped, np.maximum(rest, 0), how.classes)
    mass[np.unique(grouped)] += how.added
    mass = np.maximum(mass, how.added)
    after = transitions(neighbours, classes, how.classes)
    prior = how.prior * mass / mass.sum()
    context = np.log10((after + prior) / (after.sum(axis=1, keepdims=True) + how.prior) / mass)
    return ClassModel(how, listed, times, units, classes, context, int(tokens), int(distinct))


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by a struct ``lm``: ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text.

    Scores are logarithms to the base 10 of the text's probability: ``score`` under the class
    model, ``base_score`` from the words' counts alone. The end of a text counts as a word;
    a null text has nothing else. Rows count one by one, repeated or not.
    """
    how = model.how
    log_counts = np.log10(model.counts + how.added)

    @F.arrow_udf(StructType.fromDDL(_SCORED_TYPE))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for _, part in tx.slices(batch):
                keys, ending, first = _tokens(part, how.endings)
                unit, place = _units(keys, ending, model.keys, model.units, how.words)
                now = model.classes[unit]
                context = model.context[np.concatenate([[0], now[:-1]]), now]
                total = lambda x: np.add.reduceat(x, first[:-1]) if len(part) else x
                rare = np.flatnonzero(place < 0)
                owner = np.repeat(np.arange(len(part)), np.diff(first))[rare]
                order = np.lexsort((keys[rare], owner))
                owner, rare = owner[order], keys[rare][order]
                new = np.ones(len(rare), bool)
                new[1:] = (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                pairs = pa.StructArray.from_arrays([pa.array(rare[at].view(np.int64)), pa.array(np.diff(np.append(at, len(rare))))], ["key", "times"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[at], np.arange(len(part) + 1)), pa.int32()), pairs)
                known = (place >= 0) & (model.counts[place] > 0)
                columns = [np.diff(first), total(known.astype(np.int64)), total(np.where(place >= 0, log_counts[place], 0.0)), total(context)]
                parts.append(pa.StructArray.from_arrays([*map(pa.array, columns), lists], fields=list(_SCORED)))
            yield pa.concat_arrays(parts) if parts else pa.array([], _SCORED)

    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != text]
    found = docs.select(*[F.col(f"`{c}`") for c in columns], run(F.col(text)).alias("lm"), F.monotonically_increasing_id().alias("__row")).checkpoint()
    words = found.select("__row", F.explode("lm.rare").alias("x")).select("__row", "x.key", "x.times")
    n = F.coalesce(F.col("n"), F.lit(0))
    sums = words.join(counts.select("key", "n"), "key", "left").groupBy("__row").agg(
        F.sum(F.col("times") * F.log10(n + how.added)).alias("__share"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("__known")
    )
    share = F.col("lm.share") + F.coalesce("__share", F.lit(0.0))
    whole = float(np.log10(model.tokens + how.added * (model.distinct + 1)))
    lm = F.struct(
        "lm.n_tokens", (F.col("lm.n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        (share - F.col("lm.n_tokens") * whole).alias("base_score"), (share + F.col("lm.context")).alias("score"),
    )
    return found.join(sums, "__row", "left").select(*[F.col(f"`{c}`") for c in columns if c != "lm"], lm.alias("lm"))
