"""Comparing rows that share a key, in blocks of bounded size.

The rows of a key are dealt over parts by a hash, and a block holds one or two
parts. So however many rows share a key, a task compares a few thousand at once
and other tasks take the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.joins import broadcast_if_bounded

# Rows of a part.
PART_ROWS = 1024


def deal_parts(rows: DataFrame, key: str, node: str) -> DataFrame:
    """Adds low, parts and part to the rows (key, node, ...) whose key at least two nodes have; `low` is the smallest of these."""
    shared = rows.groupBy(key).agg(F.count(node).alias("size"), F.min(node).alias("low"), F.max(node).alias("high")).where("low < high")
    shared, _ = broadcast_if_bounded(shared.select(key, "low", F.ceil(F.col("size") / PART_ROWS).alias("parts")).checkpoint())
    return rows.join(shared, key).withColumn("part", F.pmod(F.xxhash64(node, key), "parts"))


def with_every_part(dealt: DataFrame, key: str) -> DataFrame:
    """Blocks that bring all rows of a key together; `alone` marks those of a single part."""
    return dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with")).withColumns({
        "alone": F.col("part") == F.col("with"),
        "block": F.xxhash64(key, F.least("part", "with"), F.greatest("part", "with"))}).drop("with")


def gather(rows: DataFrame, node: str) -> DataFrame:
    """The rows of each block side by side, in a fixed order."""
    return rows.repartition("block").sortWithinPartitions("block", node)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gathered rows in tables that never cut a block in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut or (held and held[-1].column("block")[-1].as_py() != block[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def row_pairs(table: pa.Table, most: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of each block once, the earlier first, at most `most` pairs at a time."""
    block = table.column("block").to_numpy()
    at, step = np.arange(len(block)), 0
    while len(at):
        step += 1
        at = at[at + step < len(block)]
        at = at[block[at] == block[at + step]]
        for begin in range(0, len(at), most):
            yield at[begin: begin + most], at[begin: begin + most] + step


def node_pairs(node: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """The nodes (a, b) of two rows each, the smaller first."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(node[one], node[other])), pa.array(np.maximum(node[one], node[other]))], ["a", "b"])
