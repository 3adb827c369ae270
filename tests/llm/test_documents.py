"""Operators on documents against plain Python versions, on made-up texts with odd rows among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recoup.llm import curriculum, decontamination, hash_ring, language_filters, licence_texts, licences, near_duplicates, quality_model, repetition, token_files

SCHEMA = "doc_id long, text string, source string, found string, shard string, mix string, licence string"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


def loud(text):
    """ASCII letters as capitals; others keep their case, as the operators only even out ASCII."""
    return text.translate({i: i - 32 for i in range(97, 123)})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:6]]
    return [None, "", " \n\t", "one", "One", "é à", *base, *near, base[0], loud(base[0]), words(rng, 30_000, 9_000), "same " * 50]


def test_benchmark_passages_are_found_at_their_place(spark, texts):
    item = " ".join(texts[8].split()[5:25])
    docs = documents(spark, [*texts, f"before, {loud(item)}! after"])
    benchmark = spark.createDataFrame([(1, item), (1, item), (None, "one"), (3, None), (4, "")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_benchmark_text(docs, benchmark).collect()}
    assert {k for k, r in rows.items() if r["found"]["spans"]} == {3, 4, 8, len(texts)} | {k for k, t in enumerate(texts) if t and item in t}
    last = rows[len(texts)]["found"]
    assert last["items"] == ["1"] and last["n_words"] == 22
    span = last["spans"][0]
    assert f"before, {loud(item)}! after"[span["start"] : span["end"]] == loud(item)
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == len(texts) + 1
    assert decontamination.without_contaminated(docs.limit(0), benchmark).columns == docs.columns


def test_benchmark_windows_equal_comparing_all_positions(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(25))) for _ in range(150)]
    items = [(f"i{k}", " ".join(rng.choice("ab") for _ in range(rng.randrange(12)))) for k in range(40)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in decontamination.find_benchmark_text(documents(spark, texts), benchmark, window=6).collect():
        text, hit, names = texts[row["doc_id"]].split(), set(), set()
        for name, item in items:
            known = item.split()
            size = min(6, len(known))
            windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
            at = [i for i in range(len(text) - size + 1) if tuple(text[i : i + size]) in windows]
            hit |= {j for i in at for j in range(i, i + size)}
            names |= {name} if at else set()
        found = row["found"]
        assert {j for s in found["spans"] for j in range(s["first_word"], s["end_word"])} == hit and found["items"] == sorted(names)


def brute_repeats(text, window=5, least=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")[:80]
    n = len(found)
    windows = Counter(tuple(found[i : i + window]) for i in range(n - window + 1))
    hit = {j for i in range(n - window + 1) if windows[tuple(found[i : i + window])] > 1 for j in range(i, i + window)}
    covered, longest = set(), 0
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and found[i + k] == found[j + k]:
                k += 1
            longest = max(longest, k)
            if k >= least:
                covered |= {*range(i, i + k), *range(j, j + k)}
    return n, len(hit), len(covered), longest


def test_repetition_equals_comparing_all_positions(spark):
    rng = random.Random(5)
    texts = [None, "", "a", *["".join(rng.choice(["a ", "b ", "é\n"]) for _ in range(rng.randrange(70))) for _ in range(80)]]
    rows = documents(spark, texts).select("doc_id", repetition.repetition_report("text").alias("r")).collect()
    for row in rows:
        r = row["r"]
        assert (r["n_words"], r["n_repeat_words"], r["covered_words"], r["longest_repeat"]) == brute_repeats(texts[row["doc_id"]])


def test_repetitive_texts_go_and_prose_stays(spark, texts):
    docs = documents(spark, texts)
    kept = repetition.without_repetitive(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(6, len(texts) - 1)}
    assert repetition.without_repetitive(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, texts, out_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*texts, " a  b \n c ", "a\x1c b", "x <|endoftext|> y", "<|endoftext|>", "a<|endoftext|>, b <|endoftext|>é  <|endoftext|>\n", "tail  "]
    docs = documents(spark, texts).unionByName(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    plain = Tokenizer.from_file(path)
    for how in ({}, {"special_as_text": True}):
        files = f"{out_dir}/files{len(how)}"
        with open(path) as f:
            token_files.write_token_files(docs, files, f.read(), 2, block_tokens=300, lanes=8, **how)
        rows = token_files.read_token_files(spark, files).orderBy("start").collect()
        if how:
            plain.encode_special_tokens = True
        start = 0
        for row, (name, text) in zip(rows, [(None, "no id"), *enumerate(texts)], strict=True):
            want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
            assert (row["doc_id"], row["start"], row["n_tokens"]) == (name, start, len(want))
            assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(want, "<u4").tobytes())
            start += len(want)


def test_empty_corpus_makes_empty_token_files(spark, out_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        token_files.write_token_files(documents(spark, ["x"]).limit(0), f"{out_dir}/none", f.read(), 2)
    assert token_files.read_token_files(spark, f"{out_dir}/none").count() == 0


def test_groups_of_near_duplicates_equal_comparing_all_pairs(spark, texts):
    def shingles(text, size):
        found = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
        return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    docs = documents(spark, texts)
    for how in (near_duplicates.NearDuplicates(shingle=4, block=4, blocks=1), near_duplicates.NearDuplicates(shingle=4, block=4, blocks=1000), near_duplicates.NearDuplicates()):
        sets = [shingles(t, how.shingle) for t in texts]
        group = list(range(len(texts)))
        for i in range(len(texts)):
            for j in range(i):
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    a, b = sorted((group[i], group[j]))
                    group = [a if g == b else g for g in group]
        rows = near_duplicates.near_duplicates(docs, how).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    kept = near_duplicates.one_of_each_group(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [i for i, g in enumerate(group) if g == i]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay_beside_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (None, "x"), (None, "x"), (None, None), (None, None)], "doc_id long, text string")
    assert Counter(r["doc_id"] for r in near_duplicates.one_of_each_group(docs).collect()) == {1: 1, 2: 1, None: 4}


def test_a_passage_in_many_long_texts_hides_no_link_between_short_ones(spark):
    rng = random.Random(4)
    passage = words(rng, 63, 10**6)
    short = range(100, 6000, 1500)
    rows = [(i, f"{passage} {words(rng, 7 if i in short else 33, 10**6)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicates(docs, near_duplicates.NearDuplicates(shingle=4)).where("doc_id != component_id").collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, 100) for i in short if i != 100}


def test_large_clusters_lose_no_link(spark):
    rng = random.Random(8)
    form = words(rng, 60, 10**6).split()
    fill = lambda n: " ".join([*form, words(rng, n, 10**6)])
    # Made-up forms filled in at length, with a changed copy of every 50th; a group of copies with one more
    # word each; and texts just short of the threshold to all of these.
    texts = [fill(40) for _ in range(1500)]
    texts += [f"{t} end" for t in texts[::50]] + [fill(1) for _ in range(400)] + [fill(14) for _ in range(120)]
    docs = documents(spark, texts)
    for how in (near_duplicates.NearDuplicates(block=64, blocks=1, drawn=8), near_duplicates.NearDuplicates(block=4096)):
        sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
        rows = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, how).collect()}
        want = {1500 + k: 50 * k for k in range(30)}
        joined = [i for i in range(1530, len(texts)) if i == 1530 or 100 * len(sets[i] & sets[1530]) >= 80 * len(sets[i] | sets[1530])]
        want |= dict.fromkeys(joined, 1530)
        assert {i: rows[i] for i in range(len(texts))} == {i: want.get(i, i) for i in range(len(texts))}


def test_rare_shingles_of_linked_sets_meet():
    rng = np.random.default_rng(2)
    for _ in range(300):
        n = int(rng.integers(1, 40))
        one = rng.choice(10**6, n, replace=False).astype(np.uint64)
        two = np.unique(np.concatenate([one[: n - int(rng.integers(0, n // 5 + 1))], rng.integers(0, 10**6, int(rng.integers(0, 4))).astype(np.uint64)]))
        sets = [np.sort(one), two, np.sort(rng.permutation(one)[: n // 2 + 1])]
        first = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        owner, rare = near_duplicates.rare_shingles(np.concatenate(sets), first, np.array([False, False, True]), 80)
        common = len(np.intersect1d(one, two))
        if 100 * common >= 80 * (len(one) + len(two) - common):
            assert np.intersect1d(rare[owner == 0], rare[owner == 1]).size


def test_shards_are_even_and_move_little(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit(1).alias("text"))
    rows = hash_ring.assign_shards(docs, 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert sum(r["shard"] != r["home_shard"] for r in rows) < 200
    more = {r["doc_id"]: r["shard"] for r in hash_ring.assign_shards(docs, 5).collect()}
    assert sum(more[r["doc_id"]] != r["shard"] for r in rows) < 450
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted(r["slot"] for r in hash_ring.assign_shards(odd, 2, ties=["text"]).collect()) == [0, 0, 1, 1]
    assert hash_ring.assign_shards(docs.limit(0), 4).count() == 0


def test_mix_meets_targets_and_follows_the_schedule(spark):
    rng = random.Random(9)
    texts = [words(rng, rng.randrange(1, 90)) for _ in range(600)] + [None, ""]
    docs = documents(spark, texts, ("a", "a", "a", "b", None))
    ramp = F.when(F.col("place") == 0, -1.0).otherwise(0.5)
    mixed = curriculum.mix_sources(docs, F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), F.col("place") + 1), ramp)
    assert set(docs.columns) <= set(mixed.columns)
    rows = [(r["source"], r["mix"]) for r in mixed.collect()]
    assert len(rows) == len(texts)
    total = sum(m["size"] for _, m in rows)
    targets = {s: m["target"] for s, m in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [m for s, m in rows if s == source]
        assert sum(m["taken"] for m in own) == pytest.approx(target, abs=1)
        assert target <= 2 * own[0]["source_size"] and all(m["taken"] <= 2 * m["size"] for m in own)
    early = [t for s, m in rows if s == "a" for t in m["moments"]]
    assert all(0 <= t <= 1 for t in early) and np.median(early) < 0.35
    order = curriculum.training_order(mixed)
    assert order.count() == sum(len(m["moments"]) for _, m in rows)
    assert curriculum.mix_sources(docs.limit(0), F.lit(1)).count() == 0


def test_shards_keep_the_order_of_training(spark, out_dir):
    rng = random.Random(6)
    docs = documents(spark, [words(rng, rng.randrange(1, 30)) for _ in range(300)])
    corpus_pipeline.source_mixing(spark, docs, "").write.parquet(f"{out_dir}/mixed")
    corpus_pipeline.sharding(spark, spark.read.parquet(f"{out_dir}/mixed"), "").write.parquet(f"{out_dir}/shards")
    rows = spark.read.parquet(f"{out_dir}/shards").select("doc_id", "shard", "position", "_metadata.file_name", "_metadata.row_index").collect()
    moments = {r["doc_id"]: r["mix"]["moments"] for r in corpus_pipeline.queries.mixed(docs).collect()}
    trained = [r["doc_id"] for r in sorted(rows, key=lambda r: r["position"])]
    assert trained == [i for _, i in sorted((t, i) for i, due in moments.items() for t in due)]
    stored = [(r["shard"], r["position"]) for r in sorted(rows, key=lambda r: (r["file_name"], r["row_index"]))]
    assert stored == sorted(stored) and len({s for s, _ in stored}) == 8


def test_licence_copies_match_as_a_whole(spark):
    mit = licence_texts.TEXTS["MIT"]
    texts = [f"Copyright (c) 2020 Someone\n{mit}".upper(), mit.replace("\n", "  ").replace(",", ""), f"{mit} more", None, "", "© 2021", "MIT"]
    known = spark.createDataFrame([*licence_texts.TEXTS.items(), ("empty", "..."), ("none", None)], "name string, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(documents(spark, texts), known).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_licence_files_match_as_published(spark):
    whole = {name: text for name, text in reversed(licence_texts.known_texts())}
    mit, bsd, apache = licence_texts.TEXTS["MIT"], whole["BSD-3-Clause"], next(t for n, t in licence_texts.known_texts() if n == "Apache-2.0" and "1. Definitions" in t)
    heads = ["MIT License\n\nCopyright (c) 2022 A B", "The MIT License (MIT)\n=====\n\nCopyright <YEAR> <HOLDER>", "# MIT License\nCopyright The Authors\nAll rights reserved."]
    wrapped = mit.replace("OR COPYRIGHT HOLDERS", "OR\nCOPYRIGHT HOLDERS")
    renamed = bsd.replace("the University nor", "Some Company, Inc. nor").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT OWNER OR")
    texts = [*[f"{head}\n\n{wrapped}" for head in heads], "BSD 3-Clause License\n\n" + renamed.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")]
    texts += [apache.replace("[yyyy] [name of copyright owner]", "2019 Someone"), whole["GPL-3.0"], whole["MPL-2.0"], "MIT License", "The MIT License is short."]
    known = spark.createDataFrame(licence_texts.known_texts(), "name string, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(documents(spark, texts), known).collect()}
    assert [found[i] for i in range(len(texts))] == ["MIT", "MIT", "MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "MPL-2.0", None, None]


def test_held_out_texts_get_their_label(spark):
    rng = random.Random(1)
    # Made-up texts: prose of one set of words, noise of another.
    rows = [(i, words(rng, 40, 90) if i % 3 else " ".join(f"#{rng.randrange(99)}!!" for _ in range(40)), int(i % 3 > 0)) for i in range(400)]
    data = spark.createDataFrame([*rows, (999, None, 1), (998, "x", None)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality(data.where("doc_id % 5 > 0 or doc_id > 900"))
    scored = data.where("doc_id % 5 = 0 or doc_id > 900").withColumn("score", quality_model.quality_score("text", model)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scored if r["doc_id"] < 900]) > 0.97
    assert not quality_model.fit_quality(data.limit(0)).any()


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    parts = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sch", "ein", "ung", "ver"], "zz": ["ñe", "llo", "ción", "que"]}
    # Made-up languages, each with syllables of its own.
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(list(parts) * 60)]
    data = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !?", "yy"), (902, "ΩΨ", None)], "doc_id long, text string, lang string")
    filters = language_filters.fit_languages(data.where("doc_id % 5 > 0"))
    found = {r["doc_id"]: (r["lang"], r["x"]) for r in data.withColumn("x", language_filters.language_of("text", filters)).collect()}
    assert np.mean([lang == x["lang"] for i, (lang, x) in found.items() if i < 900 and i % 5 == 0]) > 0.97
    assert found[900][1]["lang"] == found[901][1]["lang"] == "und" and found[902][1]["lang"] in parts
    assert language_filters.fit_languages(data.limit(0)).languages == []
