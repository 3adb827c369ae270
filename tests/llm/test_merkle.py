"""The manifest against a plain recursive version, on languages of no, one and many documents."""

import hashlib
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoup.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_tree(leaves):
    """The root, and for each leaf the siblings on its way there."""
    proofs, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i, below in enumerate(under):
            if i ^ 1 < len(leaves):
                for leaf in below:
                    proofs[leaf].append(leaves[i ^ 1])
        leaves = [digest("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", range(1, 12))
def test_addresses_are_a_permutation_and_keep_subtrees_together(levels):
    every = np.concatenate([merkle.addresses(d, np.arange(1 << d), levels) for d in range(levels)])
    assert sorted(every) == list(range((1 << levels) - 1)) and every[0] == 0
    if levels == 4:
        assert every.tolist() == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_equals_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rng = random.Random(4)
    langs = [None] * 5 + ["en"] * 41 + ["de"] * 16 + ["zz", "é"]
    rows = [(i, lang, rng.choice([None, "", "é text", "a:b"])) for i, lang in enumerate(langs)]
    rows += [(3, None, "again"), (None, "en", "no id"), (None, "en", "no id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id int, lang string, text string, tree string").repartition(5)
    manifest = merkle.build_manifest(docs, merkle.leaf("id", "text"), "lang", ["id"], {"id": F.col("id")})
    wrong = F.when(F.col("id") % 7 == 0, F.unhex(F.lit("00" * 32))).otherwise(F.col("digest"))
    found = merkle.proofs(replace(manifest, leaves=manifest.leaves.withColumn("claimed", wrong)), "claimed").collect()

    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    expected, subroots = {}, []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted([(i is not None, i or 0, digest(text(i) + text(t))) for i, n, t in rows if n == lang])
        root, proofs = brute_tree([leaf for *_, leaf in own])
        subroots.append(root)
        for place, ((known, i, leaf), proof) in enumerate(zip(own, proofs)):
            expected[lang, place] = (i if known else None, leaf, root, proof, len(subroots) - 1)
    root, above = brute_tree(subroots)
    assert len(found) == len(rows)
    for r in found:
        lang = r["tree"][1:] if r["tree"] else None
        i, leaf, subroot, proof, place = expected[lang, r["position"]]
        assert (r["id"], r["digest"].hex(), r["subroot"].hex(), r["root"].hex()) == (i, leaf, subroot, root)
        assert r["siblings"].hex() == "".join(proof + above[place])
        assert (r["folded_root"] == r["root"]) == (i is None or i % 7 != 0)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en")], "id int, lang string")
    build = lambda d: merkle.proofs(merkle.build_manifest(d, merkle.leaf("id"), "lang", ["id"]))
    row = build(docs).first()
    assert row["digest"] == row["subroot"] == row["root"] == row["folded_root"] and row["siblings"] == b""
    assert build(docs.limit(0)).count() == 0
