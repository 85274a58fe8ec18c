"""Prepares a corpus for training: from raw documents to sharded, mixed and clean ones.

Each stage works on what the one before kept. All but the last return the
columns of `documents`; the last adds the shard. `run` writes each stage's
result as Parquet below the session's checkpoint folder and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerfix.llm import leaks, mixing, near_copies, quality, sharding
from ledgerfix.llm.folder import table
from ledgerfix.sources.workspace import work_folder

SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality trees reject."""
    return quality.good_documents(docs, quality.train(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share a passage with the benchmark."""
    return leaks.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return docs.withColumn("shard", sharding.shard_of("doc_id", SHARDS))


STAGES = [
    ("keep good documents", keep_good),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_leaks),
    ("mix sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs, base = table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
        if i:
            # This run wrote the stage before itself, and nothing reads it any more.
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{i - 1}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return docs
