"""A text quality classifier with subword embeddings, trained by stochastic gradient descent.

A text is the average of learned vectors, one for each of its words and for the character
n-grams inside them, found by hash in a table of fixed size. A linear layer and a softmax
turn the average into the probability of each label. Unknown words still score through
their parts. A word that already occurred shortly before also counts under a feature of its
own, so that a text of few words said over and over can be told from prose.

Training reads a bounded sample of labelled texts in one task. As averaging and the output
layer are linear, a trained model shrinks to one number a feature, and scoring is a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.llm import text as tx


@dataclass(frozen=True)
class QualityTraining:
    """``sample``: about how many labelled texts are learned from at most, however large the corpus."""

    sample: int = 3000
    bits: int = 18
    dimensions: int = 8
    ngrams: tuple[int, ...] = (3, 4)
    steps: int = 240
    batch: int = 64
    rate: float = 20.0
    seed: int = 7


def features(texts: pa.Array, bits: int, ngrams: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features of each text, and where each text's begin."""
    words = tx.segment(texts)
    hashes = tx.word_hashes(words)
    shift = np.uint64(64 - bits)
    text = np.repeat(np.arange(len(texts)), words.counts)
    again = np.zeros(len(hashes), bool)
    for back in (1, 2, 3, 5, 8):  # said again at a distance of a few words
        again[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    found = [(hashes >> shift, words.first), (again.astype(np.uint64), words.first)]
    found += [(value >> np.uint32(32 - bits), first) for value, first in (tx.char_ngrams(words, n) for n in ngrams)]
    rows = np.concatenate([v.astype(np.int32) for v, _ in found])
    owner = np.concatenate([np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(f)) for _, f in found])
    order = np.argsort(owner, kind="stable")
    return rows[order], np.concatenate([[0], np.cumsum(sum(np.diff(f) for _, f in found))])


def train(texts: pa.Array, labels: np.ndarray, how: QualityTraining) -> np.ndarray:
    """The score of every feature, and last the bias, for the log odds of label 1."""
    rows, first = features(texts, how.bits, how.ngrams)
    sizes = np.maximum(np.diff(first), 1)
    random = np.random.default_rng(how.seed)
    table = random.uniform(-1, 1, (how.dimensions, 1 << how.bits)).astype(np.float32) / how.dimensions
    output, bias = np.zeros((2, how.dimensions), np.float32), np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)[labels]
    done = 0
    while done < how.steps:
        shuffled = random.permutation(len(labels))
        for at in range(0, len(labels), how.batch):
            own = np.sort(shuffled[at : at + how.batch])
            used = np.concatenate([rows[first[i] : first[i + 1]] for i in own])
            to = np.repeat(np.arange(len(own)), first[own + 1] - first[own])
            ids, place = np.unique(used, return_inverse=True)
            share = (1 / sizes[own])[to]
            # Counts of each feature by text: both directions of the step are products with them.
            weight = np.bincount(to * len(ids) + place, share, len(own) * len(ids)).reshape(len(own), -1).astype(np.float32)
            known = table[:, ids]
            mean = weight @ known.T
            logits = mean @ output.T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[own]) / len(own)
            rate = how.rate * max(0.0, 1 - done / how.steps)
            table[:, ids] -= rate * (output.T @ error.T @ weight)
            output -= rate * 0.1 * (error.T @ mean)
            bias -= rate * 0.1 * error.sum(axis=0)
            done += 1
    return np.append((output[1] - output[0]) @ table, bias[1] - bias[0]).astype("<f4")


def fit_quality(labelled: DataFrame, how: QualityTraining = QualityTraining()) -> np.ndarray:
    """Learn from rows of ``doc_id``, ``text`` and ``quality`` (0 or 1); rows without a label don't count.

    Of more than ``how.sample`` rows, those with the smallest hashes of their ids are taken.
    Without any row, every text scores a half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            table = pa.Table.from_batches(found).sort_by("doc_id").combine_chunks()
            scores = train(table["text"].combine_chunks(), table["quality"].to_numpy(), how)
            yield pa.RecordBatch.from_arrays([pa.array([scores.tobytes()], pa.binary())], ["model"])

    known = labelled.where("quality in (0, 1)").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    # The sample moves to one task; the corpus that it is taken from is still read by many.
    model = known.repartition(1).mapInArrow(run, "model binary").first()
    return np.frombuffer(model["model"], "<f4") if model else np.zeros((1 << how.bits) + 1, "<f4")


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed: Column, sample: int) -> DataFrame:
    """Up to ``sample`` labelled documents among those ``allowed``, the same ones in every run."""
    chosen = labels.where("quality in (0, 1)").where(allowed).select("doc_id", "quality")
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_score(text: Column | str, model: np.ndarray, how: QualityTraining = QualityTraining()) -> Column:
    """The probability of label 1 for a text; one without words gets the model's bias alone."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, bias = model[:-1], float(model[-1])
        for texts in batches:
            out = [np.zeros(0)]
            for _, part in tx.slices(texts):
                rows, first = features(part, how.bits, how.ngrams)
                total = np.concatenate([[0.0], np.cumsum(table[rows], dtype=np.float64)])
                odds = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1) + bias
                out.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
            yield pa.array(np.concatenate(out))

    return run(F.col(text) if isinstance(text, str) else text)
