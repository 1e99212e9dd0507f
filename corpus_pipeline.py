"""Prepare a training corpus from raw documents.

Low-quality texts go first, then near copies and texts that overlap with the
benchmark.  What is left is mixed across its sources and cut into shards.  Every
stage is written as Parquet and read again by the next one, so a lost executor
costs part of one stage at most.  All stages but the last keep the columns of
``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeprep.llm.decontamination import drop_contaminated
from tradeprep.llm.jaccard import keep_one_per_group
from tradeprep.llm.mixing import repeat_to_mix
from tradeprep.llm.quality import keep_good
from tradeprep.llm.sharding import shard_by_bytes
from tradeprep.llm.shared import stored

SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ("n_chars",))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share too much with the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return repeat_to_mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the corpus into shards of nearly equal bytes."""
    return shard_by_bytes(docs, "coalesce(octet_length(text), 0) + 1", ["doc_id"], SHARDS)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
