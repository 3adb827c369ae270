"""From raw documents to shards of training text.

Each stage reads what the one before wrote and works on all of it. Every stage but the
last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.llm import curriculum, decontamination, hash_ring, near_duplicates, queries, repetition
from recoup.session import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return repetition.without_repetitive(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, some documents twice, in the order of training."""
    return curriculum.training_order(queries.mixed(docs))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents over shards of equal counts, each in the order of training.

    ``position`` grows along the files that mixing wrote, with gaps between files.
    ``slot`` is a row's place on the ring and says nothing of training.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    placed = docs.withColumn("position", F.shiftleft(file, 40) + F.col("_metadata.row_index"))
    return hash_ring.assign_shards(placed, queries.SHARDS, ties=["position"]).orderBy("shard", "position")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is a table under the checkpoint folder."""
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
