"""Phrases against plain counting, on made-up texts with odd rows among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from recoup.llm import collocations
from recoup.llm.collocations import Collocations


def brute(docs, how):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for k in range(1, how.words + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        every = {p: a for p, a in f.items() if len(p) > 1 and a >= how.least}
        rows = []
        for p, a in every.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= how.absorbed * a and inside(q) for q, b in every.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[: how.top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("rows", [500_000, 40])
def test_phrases_equal_plain_counting(spark, rows):
    rng = random.Random(8)
    some = ["a", "B", "b", "é", "\x01", "w", "long-word", "rare", "it's", "A"]
    docs = [(None, None), ("en", ""), ("en", " \t. ,"), ("und", "a b"), ("fr", "a b c d e f")]
    for _ in range(90):
        text = "".join(rng.choice(some[: rng.randrange(2, 10)]) + rng.choice([" ", "  ", " ", "\t", ". ", "\n", " "]) for _ in range(40))
        docs.append((rng.choice(["en", "de", None]), text))
    docs += [("en", "one two three four five six seven")] * 9
    how = Collocations(least=7, top=60, rows=rows)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, n int").repartition(4)
    found = [tuple(r) for r in collocations.collocations(table, how).collect()]
    expected = brute(docs, how)
    assert len(expected) > 60 and sorted(found) == expected
    assert collocations.collocations(table.limit(0), how).count() == 0


def test_scores_need_more_than_64_bits(spark):
    big = 10**15
    words = spark.createDataFrame([("x", "a", 2 * big), ("x", "b", 3 * big), ("x", None, 1000 * big)], "lang string, word string, a long")
    phrases = spark.createDataFrame([("x", ["a", "b"], big)], "lang string, words array<string>, a long")
    row = collocations.scored_phrases(words, phrases, Collocations()).first()
    assert row["score"] == 1000 * big * (1000 * big) // (2 * big * 3 * big)


def test_quicksort_counts_prefixes_and_abandons_rare_ones():
    rng = np.random.default_rng(2)
    codes, counts = rng.integers(0, 4, (3, 400)).astype(np.int32), rng.integers(1, 4, 400)
    expected = Counter()
    for column, n in zip(codes.T.tolist(), counts.tolist()):
        for k in (1, 2, 3):
            expected[tuple(column[:k])] += n
    found = collocations.frequent_prefixes(codes, counts, 30, np.zeros(400, bool))
    assert {tuple(codes[:k, row].tolist()): n for row, k, n in found} == {p: n for p, n in expected.items() if n >= 30}
