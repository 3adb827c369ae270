"""Groups of near-duplicate texts: MinHash bands, odd sketches and exact confirmation.

1. One pass over the texts gives each a set of word shingles, MinHash samples of it, hashes
   of bands of samples, and an odd sketch: a bitmap in which every sample flips one bit.
   The number of bits in which two sketches differ estimates high similarities closely
   (Mitzenmacher, Pagh and Pham, 2014).
2. Texts with equal shingle sets are one from here on.
3. Texts that share a band, directly or through others, form a cluster. Work and rows are in
   proportion to the texts, however many share a band.
4. Inside a cluster all sketches are compared, and every pair that may reach the
   threshold is confirmed on the full shingle sets. A task returns a spanning set of
   links, at most one for each text.
5. A cluster of a few blocks is compared block by block. A larger one is cut into blocks that
   each meet a few texts drawn from the whole cluster, so that the copies of one text are joined at once. Linked texts share a
   shingle among the rarest fifth of each, so only texts that share such a shingle with
   another group go on, in new clusters. A template that many texts fill in differently
   brings none of them together. What no longer shrinks is compared block by block.
6. Connected components of all links are the groups.

With 42 bands of 6 samples, a pair of similarity 0.8 shares 11 bands on average and none
with a chance of 3 in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoup.functions.components import connected_components
from recoup.llm import text as tx
from recoup.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class NearDuplicates:
    """Texts are linked whose sets of ``shingle`` words have a Jaccard similarity of ``percent`` or more.

    ``margin``: how far a sketch's estimate may lie below the truth; about four times its error.
    ``block``: texts of a cluster that one task compares with as many others.
    ``blocks``: up to how many blocks of a cluster are compared with one another at once, which sends each text
    to as many tasks. Larger clusters are first split by their rare shingles. Both ways find all links.
    ``drawn``: about how many texts of such a larger cluster every block meets.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    sketch_bits: int = 1024
    margin: float = 0.11
    block: int = 512
    blocks: int = 16
    drawn: int = 64

    @property
    def samples(self) -> int:
        return self.bands * self.rows


_SIGNATURE = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin."""
    words = tx.segment(texts, lower=True)
    found, first = tx.shingles(tx.word_hashes(words), words.first, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def minhash(found: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """Samples (columns) of each text's set (rows); 0 for an empty set."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 31, samples).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    added = random.integers(0, 1 << 32, samples).astype(np.uint32)
    full = np.diff(first) > 0
    out = np.zeros((samples, len(full)), np.uint32)
    if full.any():
        base = (found >> np.uint64(32)).astype(np.uint32)
        heads, value = first[:-1][full], np.empty_like(base)
        for k in range(samples):
            np.multiply(base, factors[k], out=value)
            value += added[k]
            out[k, full] = np.minimum.reduceat(value, heads)
    return out.T


def odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps (rows of 64-bit words) in which each sample flips the bit that it hashes to."""
    numbered = samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))
    at = (tx.mix(numbered) % np.uint64(bits)).astype(np.int64) + np.arange(len(samples))[:, None] * bits
    odd = np.bincount(at.ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), bits), axis=1).view(np.uint64)


def sketch_similarity(flipped: np.ndarray, samples: int, bits: int) -> np.ndarray:
    """The similarity that explains a number of different bits."""
    left = np.maximum(1 - 2 * flipped / bits, 1e-9)
    return 1 + bits * np.log(left) / (4 * samples)


def signatures(docs: DataFrame, how: NearDuplicates, id_col: str, text_col: str) -> DataFrame:
    """A row for every text: its set's size and digest, its bands' hashes and its odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in tx.slices(batch.column(1)):
                found, first = shingle_sets(part, how.shingle)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(found), dtype=np.uint64)])
                other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(found ^ np.uint64(0x5555)), dtype=np.uint64)])
                samples = minhash(found, first, how.samples)
                hashes = samples.reshape(len(part), how.bands, how.rows).astype(np.uint64)
                bands = np.zeros((len(part), how.bands), np.uint64) + np.arange(how.bands, dtype=np.uint64)
                for k in range(how.rows):
                    bands = tx.mix(bands + hashes[:, :, k])
                sketches = odd_sketches(samples, how.sketch_bits)
                digest = lambda t: pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)), pa.array(np.diff(first)), digest(total), digest(other),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * how.bands, pa.int32()), pa.array(bands.view(np.int64).ravel())),
                        pa.array([x.tobytes() for x in sketches], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, _SIGNATURE)


def _joined(members: DataFrame, key: str) -> DataFrame:
    """``id`` and ``cluster`` of all ids that share a key with another, directly or through others."""
    shared = members.groupBy(key).agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").drop("last")
    found = connected_components(members.join(shared, key).select(F.col("id").alias("a"), F.col("hub").alias("b")))
    found = found.withColumnRenamed("root", "cluster")
    return found.unionByName(found.select(F.col("cluster").alias("id"), "cluster").distinct())


def _sets_of(table: pa.Table, how: NearDuplicates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    sketches = [np.zeros((0, how.sketch_bits // 64), np.uint64)]
    for _, texts in tx.slices(table["text"]):
        found, first = shingle_sets(texts, how.shingle)
        parts.append(found)
        counts.append(np.diff(first))
        sketches.append(odd_sketches(minhash(found, first, how.samples), how.sketch_bits))
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.concatenate(sketches)


def confirmed_links(left: np.ndarray, right: np.ndarray, found: np.ndarray, first: np.ndarray, sketches: np.ndarray, how: NearDuplicates) -> list[tuple[int, int]]:
    """Links that join all texts of two blocks (row numbers) that exact similarity joins.

    Candidates come from the sketches, the most similar first. A pair whose texts are
    joined already needs no confirmation; every other candidate is confirmed.
    """
    group = np.arange(len(first) - 1)
    links = []
    least = how.percent / 100 - how.margin
    candidates = []
    for i in left:
        others = right[right > i] if left is right else right
        score = sketch_similarity(np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1), how.samples, how.sketch_bits)
        own = int(first[i + 1] - first[i])
        sizes = first[others + 1] - first[others]
        may = (score >= least) & (100 * np.minimum(sizes, own) >= how.percent * np.maximum(sizes, own))
        candidates.append((score[may], np.full(int(may.sum()), i), others[may]))
    if not candidates:
        return links
    score, one, two = (np.concatenate([c[k] for c in candidates]) for k in range(3))
    order = np.argsort(-score, kind="stable")
    one, two = one[order], two[order]
    at = 0
    while at < len(one):
        apart = np.flatnonzero(group[one[at : at + 4096]] != group[two[at : at + 4096]])
        for k in apart + at:
            i, j = int(one[k]), int(two[k])
            if group[i] == group[j]:
                continue
            a, b = found[first[i] : first[i + 1]], found[first[j] : first[j + 1]]
            place = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int((b[place] == a).sum())
            if 100 * common >= how.percent * (len(a) + len(b) - common):
                links.append((i, j))
                group[group == group[j]] = group[i]
        at += 4096
    return links


def rare_shingles(found: np.ndarray, first: np.ndarray, drawn: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shingles: of each text so many of the rarest that linked texts have one in common.

    Rare are shingles that few of the ``drawn`` texts hold. Any order would do that is the
    same for all texts; this one puts what a cluster has in common last.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    common, times = np.unique(found[drawn[owner]], return_counts=True)
    common, times = np.append(common, np.uint64(0)), np.append(times, 0)
    at = np.searchsorted(common[:-1], found)
    order = np.lexsort((found, np.where(common[at] == found, times[at], 0), owner))
    place = np.arange(len(found)) - np.repeat(first[:-1], counts)
    few = place < np.repeat(counts + -percent * counts // 100 + 1, counts)
    return owner[few], found[order][few]


def _compared_in_parts(texts: DataFrame, clusters: DataFrame, sizes: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links ``a``, ``b`` within the parts of all clusters; of large ones also texts ``a`` with their ``rare`` shingles."""
    parts = F.ceil(F.col("n") / how.block).cast("int")
    draw = F.xxhash64("id", "cluster")
    dealt = clusters.join(sizes, "cluster").select(
        "id", "cluster", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("home"),
        ((parts > 1) & (F.pmod(draw, F.col("n")) < how.drawn)).alias("drawn"),
    )
    met = F.when(F.col("drawn"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home"))
    tasks = dealt.withColumn("part", F.explode(met))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        found, first, sketches = _sets_of(table, how)
        ids, everyone = table["id"].to_numpy(), np.arange(len(table))
        links = np.array(confirmed_links(everyone, everyone, found, first, sketches, how), np.int64).reshape(-1, 2)
        out = [pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]], "rare": pa.nulls(len(links), pa.list_(pa.int64()))})]
        if table["parts"][0].as_py() > 1:
            row, rare = rare_shingles(found, first, table["drawn"].to_numpy(), how.percent)
            own = table["home"].to_numpy() == table["part"].to_numpy()
            cluster = table["cluster"].to_numpy()[row].view(np.uint64)
            key = pa.array(tx.mix(rare ^ tx.mix(cluster)).view(np.int64))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(table)))])
            held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), key)
            out.append(pa.table({"a": ids, "b": pa.nulls(len(ids), pa.int64()), "rare": held}).filter(pa.array(own)))
        return pa.concat_tables(out)

    return texts.join(tasks, "id").groupBy("cluster", "part").applyInArrow(run, "a bigint, b bigint, rare array<bigint>")


def _still_apart(compared: DataFrame) -> DataFrame:
    """Clusters of the texts that share a rare shingle with a text of another group."""
    roots = connected_components(compared.where("rare is null").select("a", "b"))
    rare = compared.where("rare is not null").select(F.col("a").alias("id"), "rare")
    texts = rare.join(roots, "id", "left").select("id", "rare", F.coalesce("root", "id").alias("group")).checkpoint()
    rare = texts.select("id", "group", F.explode("rare").alias("rare"))
    several = rare.groupBy("rare").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("rare")
    return _joined(rare.join(several, "rare").select("id", "rare"), "rare").join(texts.select("id", "group"), "id")


def _compared_by_blocks(texts: DataFrame, clusters: DataFrame, sizes: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links ``a``, ``b`` between all texts of a cluster, but for pairs within its largest group."""
    main = (F.col("group") == F.col("main")) & (F.col("n_main") > 0)
    mains, others = F.ceil(F.col("n_main") / how.block).cast("int"), F.ceil((F.col("n") - F.col("n_main")) / how.block).cast("int")
    place = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = clusters.join(sizes.where("n > n_main"), "cluster").select(
        "id", "cluster", F.when(main, place(mains)).otherwise(mains + place(others)).alias("block"),
        F.when(main, mains).otherwise(0).alias("from"), (mains + others - 1).alias("to"),
    )
    # Every two blocks meet once, in the task named by both.
    tasks = dealt.withColumn("other", F.explode(F.sequence("from", "to"))).select(
        "id", "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        found, first, sketches = _sets_of(table, how)
        block = table["block"].to_numpy()
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        left = np.flatnonzero(block == one)
        right = left if one == two else np.flatnonzero(block == two)
        links = np.array(confirmed_links(left, right, found, first, sketches, how), np.int64).reshape(-1, 2)
        ids = table["id"].to_numpy()
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return texts.join(tasks, "id").groupBy("cluster", "one", "two").applyInArrow(run, "a bigint, b bigint")


def _links(texts: DataFrame, clusters: DataFrame, how: NearDuplicates) -> DataFrame:
    """Confirmed links ``a``, ``b`` that join all linked texts of the clusters. ``texts``: ``id``, ``text``."""
    clusters, links, before = clusters.withColumn("group", F.col("id")), None, math.inf
    while True:
        sizes = clusters.groupBy("cluster", "group").count().groupBy("cluster").agg(
            F.sum("count").alias("n"), F.when(F.max("count") > 1, F.max("count")).otherwise(0).alias("n_main"), F.max_by("group", F.struct("count", "group")).alias("main")
        ).checkpoint()
        pairs = sizes.where(F.col("n") > how.block * how.blocks).agg(F.sum(F.col("n").cast("double") * (F.col("n") - F.col("n_main")))).first()[0] or 0
        shrinks = 0 < pairs <= before / 2
        found = (_compared_in_parts if shrinks else _compared_by_blocks)(texts, clusters, sizes, how).checkpoint()
        new = (found.where("rare is null") if shrinks else found).select("a", "b")
        links = new if links is None else links.unionByName(new)
        if not shrinks:
            return links
        clusters, before = _still_apart(found).checkpoint(), pairs


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links. A text of
    fewer words than a shingle has one shingle of all its words. One that is null or has
    no words has none and is linked with nothing. A row without an id takes part in no
    link; it is given the group of an equal text. Rows that repeat an id are one
    document of as many texts, each with a row in the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = signatures(docs, how, id_col, text_col).checkpoint()
    digest = ["n_shingles", "set_a", "set_b"]
    known = signed.where("n_shingles > 0 and id is not null")
    sets = known.groupBy(*digest).agg(F.min(F.struct("id", "bands", "sketch")).alias("x")).select(*digest, "x.*").checkpoint()
    clusters = _joined(sets.select("id", F.explode("bands").alias("band")), "band").checkpoint()
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    roots = connected_components(_links(texts, clusters, how))
    groups = sets.select(*digest, "id").join(roots, "id", "left").select(*digest, F.coalesce("root", "id").alias("group"))
    out = signed.select("id", *digest).join(groups, digest, "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("group", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents without those that have a near duplicate of a smaller id, columns as they came.

    Rows that repeat both id and text stay once; rows without an id stay.
    """
    found = near_duplicates(docs, how).where("doc_id != component_id").select(F.col("doc_id").alias("__gone")).distinct()
    kept = docs.join(found, docs["doc_id"] == found["__gone"], "left_anti")
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count()
    if not again:
        return kept
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())  # keeps rows without an id apart
    return kept.withColumn("__own", own).dropDuplicates(["doc_id", "text", "__own"]).drop("__own")
