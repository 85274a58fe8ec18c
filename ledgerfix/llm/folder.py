"""Corpus jobs over a folder of tables, one Parquet table each: documents, labels, pages, benchmark, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfix.llm import (
    chat, divergence, language, leaks, main_text, mixing, near_copies, near_vectors, nearest, quality, secrets, sharding, whitening,
)
from ledgerfix.llm.sampling import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by trees fitted on the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.train(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.plan_mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents, and which document of each stays."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document."""
    return sharding.number_in_shards(table(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, access keys, long hexadecimal or other random strings."""
    docs = table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.list_spans(F.col("known")), 256).alias("base_sha256"),
        secrets.list_spans(F.array_sort(F.concat("known", "random"))).alias("spans"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings, and which row of each stays."""
    return near_vectors.near_vector_groups(table(spark, folder, "embeddings"))


def predict_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.predict_language(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first principal components of each embedding at unit variance, and how well they are decorrelated."""
    rows = whitening.usable_vectors(table(spark, folder, "embeddings"))
    model = whitening.fit_whitening(rows)
    found = whitening.whiten(rows, model)
    error = whitening.identity_error(found, model)
    share = F.element_at(F.array(*(F.lit(x / (model.trace or 1)) for x in model.values[:whitening.COMPONENTS].tolist()), F.lit(0.0)), F.col("component"))
    return found.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).withColumn(
        "component", F.col("at") + 1).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"),
        F.lit(error).alias("identity_error"))


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each of them."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_rows(vectors, vectors.where("vec_id % 20 = 0"), 20)


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations as training windows and reads them back, to compare with the source."""
    return chat.summarize_windows(chat.format_windows(turns))
