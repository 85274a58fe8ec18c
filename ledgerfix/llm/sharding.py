"""Stable shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. When a
shard is added, a document stays where it is or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.numbering import number_rows


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: the last of its jumps that lands below `shards`."""
    keys, at, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[moving] = (at[moving] + 1) * (float(1 << 31) / ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(float))
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(key: str, shards: int) -> Column:
    """The shard, from 0, of a row by its key column; rows without a key share one shard."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump(keys.to_numpy(), shards), dtype="int32")
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "int")(F.xxhash64(key))


def number_in_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: one row for each row of docs (doc_id, text, ...).

    size is the text's UTF-8 bytes plus 1, text_crc32 its checksum (null: as
    empty), slot counts the rows of a shard from 0 by doc_id, and grown_shard is
    the shard if there were one more. No task numbers a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of("doc_id", shards).alias("shard"),
        shard_of("doc_id", shards + 1).alias("grown_shard"))
    numbered = number_rows(placed, ["doc_id"], "slot", ["shard"])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
