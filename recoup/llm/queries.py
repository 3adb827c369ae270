"""The corpus operators applied to a folder of tables, with the settings used in production.

Every function takes the session and the folder, reads whole tables and returns one row per
document, with digests in place of long texts and lists so that runs can be compared.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.llm import class_model, collocations, curriculum, decontamination, hash_ring, language_filters, licence_texts, licences, merkle, near_duplicates, quality_model, repetition, token_files
from recoup.llm.text import held_out_expression
from recoup.session import ensure_checkpoint_dir

SHARDS = 8
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ten words of benchmark items, and how much of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "found.spans",
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, symbols and repetition of every document, and whether it is fit for training."""
    docs = table(spark, data_dir, "documents").select("doc_id", repetition.repetition_report("text").alias("r"))
    failed = repetition.base_failed("r")
    counts = [f"r.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    kept = ~failed & ~repetition.too_repetitive("r")
    return docs.select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "r.covered_words", "r.longest_repeat", "r.spans")


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as coded token files and read them back: each document's place and checksum."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is a copy of, if any."""
    known = spark.createDataFrame(licence_texts.known_texts(), "name string, text string")
    return licences.find_licences(table(spark, data_dir, "documents").select("doc_id", "text"), known).select("doc_id", "licence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.expr(held_out_expression("doc_id"))
    how = quality_model.QualityTraining()
    sample = quality_model.labelled_sample(docs, table(spark, data_dir, "labels"), ~held_out, how.sample)
    score = quality_model.quality_score("text", quality_model.fit_quality(sample, how), how)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the texts outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.expr(held_out_expression("doc_id"))
    filters = language_filters.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_filters.language_of("text", filters).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards whose numbers of documents differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = hash_ring.assign_shards(docs, SHARDS, ties=["text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words, directly or through others."""
    found = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), near_duplicates.NearDuplicates(shingle=4))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mixed(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """The production mix: sources weigh 5, 2, 1 in turn by name, the first of three more early on, the last later."""
    turn = (F.col("place") % 3 + 1).cast("int")
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), turn)
    ramp = F.element_at(F.array(*map(F.lit, (-0.5, 0.0, 0.5))), turn)
    return curriculum.mix_sources(docs, weight, ramp, size=size)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, in the order of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", curriculum.word_count().alias("n_words"))
    found = mixed(docs, F.col("n_words")).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.moments")
    return found.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in the corpus manifest, tried on copies of which one in seven was changed on the way."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, data_dir, "documents").select(*fields, (F.col("n_chars") + 1).alias("changed"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    received = F.when(changed, merkle.leaf("doc_id", "source", "lang", "changed", "text"))
    digest = merkle.leaf(*fields)
    manifest = merkle.build_manifest(docs, digest, "lang", ["doc_id"], {"doc_id": F.col("doc_id"), "received": received})
    leaves = manifest.leaves.withColumn("received", F.coalesce("received", "digest"))
    found = merkle.proofs(replace(manifest, leaves=leaves), "received")
    text = lambda c: F.lower(F.hex(c))
    return found.select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"), text("folded_root").alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a class model learned from nine documents in ten."""
    held_out = F.expr(held_out_expression("doc_id", 10))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    how = class_model.ClassTraining()
    learned = docs.where("not coalesce(held_out, false)")
    ensure_checkpoint_dir(spark)
    counts = class_model.token_counts(learned.select("text"), how.endings).checkpoint()
    model = class_model.fit_classes(learned, counts, how)
    scored = class_model.score_texts(docs, model, counts)
    tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return scored.select("doc_id", "held_out", "lm.n_tokens", "lm.n_known", tokens, "lm.base_score", "lm.score")
