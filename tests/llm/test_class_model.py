"""The class model against plain counts and likelihoods, and on made-up texts whose words alternate by kind."""

import math
import random
import re
from collections import Counter

import numpy as np

from recoup.llm import class_model
from recoup.llm.class_model import ClassTraining

SMALL = ClassTraining(classes=6, words=30, endings=8, listed=45, rounds=5, tasks=2)


def sentences(rng, n, extra=0):
    """A made-up language: thing, deed, thing, deed ... with some rare words."""
    kinds = [[f"ding{i}" for i in range(12)], [f"tu{i}t" for i in range(12)]]
    return [" ".join(rng.choice(kinds[k % 2]) if rng.random() > extra else f"x{rng.randrange(300)}en" for k in range(rng.randrange(2, 30))) for _ in range(n)]


def fitted(spark, texts, how=SMALL):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    counts = class_model.token_counts(docs, how.endings).checkpoint()
    return class_model.fit_classes(docs, counts, how), counts


def test_scores_equal_plain_counts_and_beat_them_on_new_texts(spark):
    rng = random.Random(9)
    learned = [None, "", "É é", *sentences(rng, 300, 0.1)]
    new = [None, "", " \n", "never seen", "DING1 tu2t", *sentences(rng, 60, 0.1)]
    model, counts = fitted(spark, learned)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(new)], "id int, text string, key string, n int")
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    seen = Counter(w for t in learned for w in split(t))
    total = sum(seen.values())
    assert (model.tokens, model.distinct) == (total, len(seen))
    rows = class_model.score_texts(docs, model, counts).collect()
    assert len(rows) == len(new) and rows[0]["key"] == "x"
    for r in rows:
        found, lm = split(new[r["id"]]), r["lm"]
        assert (lm["n_tokens"], lm["n_known"]) == (len(found), sum(w in seen for w in found))
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in found)
        assert math.isclose(lm["base_score"], base, rel_tol=1e-9)
    assert sum(r["lm"]["score"] for r in rows) > sum(r["lm"]["base_score"] for r in rows) + 0.2 * sum(r["lm"]["n_tokens"] for r in rows)


def test_probabilities_after_any_class_add_up_to_one(spark):
    learned = sentences(random.Random(1), 200, 0.2)
    model, counts = fitted(spark, learned)
    rows = counts.toPandas()
    unit, _ = class_model._units(rows["key"].to_numpy().view(np.uint64), rows["ending"].to_numpy(), model.keys, model.units, SMALL.words)
    context = 10.0 ** model.context[:, model.classes[unit]]
    unseen = 10.0 ** model.context[:, np.unique(model.classes[1 + SMALL.words :])]
    total = context @ (rows["n"].to_numpy() + SMALL.added) + SMALL.added * unseen.sum(axis=1)
    empty = np.setdiff1d(np.arange(SMALL.classes), model.classes[np.append(unit, np.arange(1 + SMALL.words, len(model.classes)))])
    assert not len(empty) and np.allclose(total, 1)


def test_best_class_is_that_of_the_highest_likelihood():
    rng = np.random.default_rng(3)
    for _ in range(20):
        total = rng.integers(0, 30, (5, 5)).astype(float)
        before, after, itself = rng.integers(0, 9, 5).astype(float), rng.integers(0, 9, 5).astype(float), 4.0

        def likelihood(c):
            t = total.copy()
            t[c] += after
            t[:, c] += before
            t[c, c] += itself
            h = lambda x: sum(v * math.log(v) for v in x if v > 0)
            return h(t.ravel()) - h(t.sum(axis=0)) - h(t.sum(axis=1))

        assert class_model.best_class(total, before, after, itself) == max(range(1, 5), key=likelihood)


def test_nothing_to_learn_from(spark):
    model, counts = fitted(spark, [])
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    rows = class_model.score_texts(docs, model, counts).collect()
    assert [r["lm"]["n_known"] for r in rows] == [0, 0] and all(math.isfinite(r["lm"]["score"]) for r in rows)
    assert class_model.score_texts(docs.limit(0), model, counts).count() == 0
