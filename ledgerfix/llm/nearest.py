"""Exact search for the rows with the largest inner products, as tiled matrix products.

Queries are dealt to groups of bounded size and candidates to shards. A cell
is one group and one shard: the task that has it keeps the group in memory and
streams the shard past it, a tile at a time. Of each tile only the best rows of
every query stay, and are merged with the best ones so far. What the shards
found is then merged in a tree, so no task ever holds more than a few short
lists for a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
# Queries that a task holds at once.
GROUP_ROWS = 8192
# Queries and candidates of one matrix product.
TILE_QUERIES = 512
TILE_ROWS = 4096
# Lists that one step of the merging tree takes together.
FAN = 16
# Vectors with an entry of this size or more take no part: products would leave the range of a long.
LIMIT = float(1 << 19)
NONE = -(1 << 62)


def whole_numbers(embedding: Column) -> Column:
    """floor(SCALE * entry) for all entries; null for a vector that is null or empty or has an unusable entry."""
    known = (F.size(embedding) > 0) & F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < LIMIT))
    return F.when(known, F.transform(embedding, lambda c: F.floor(F.lit(float(SCALE)) * c).cast("int")))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest of each row of scores with their ids; of equal ones those that stand first."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > limit, scores == limit
    room = k - above.sum(axis=1, keepdims=True)
    at = np.nonzero(above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= room)))[1].reshape(-1, k)
    return np.take_along_axis(scores, at, 1), np.take_along_axis(np.broadcast_to(ids, scores.shape), at, 1)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floats while these hold every whole number that can occur."""
    most = int(np.abs(queries).max()) * int(np.abs(rows).max()) * queries.shape[1]
    kind = float if most < 1 << 53 else np.int64
    return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)


class _Cell:
    """A group of queries and the best candidates seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores, self.found = np.zeros((len(ids), 0), np.int64), np.zeros((len(ids), 0), np.int64)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares candidates; they come by rising id, so of equal scores the first one counts."""
        parts = []
        for i in range(0, len(self.ids), TILE_QUERIES):
            part = slice(i, i + TILE_QUERIES)
            scores = _products(self.vectors[part], vectors)
            scores[self.ids[part, None] == ids] = NONE
            scores, found = _best(scores, ids, self.k)
            parts.append(_best(np.hstack([self.scores[part], scores]), np.hstack([self.found[part], found]), self.k))
        self.scores, self.found = (np.vstack(x) for x in zip(*parts, strict=True))

    def lists(self, shard: int) -> pa.RecordBatch:
        """A list (order, vec_id) for each query, order being the score with its sign turned."""
        real = self.scores > NONE
        items = pa.StructArray.from_arrays([pa.array(-self.scores[real]), pa.array(self.found[real])], ["order", "vec_id"])
        ends = np.concatenate([[0], real.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids), pa.array(np.full(len(self.ids), shard, np.int32)), pa.ListArray.from_arrays(ends, items)],
            ["query_id", "shard", "best"])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """((length, group, shard, role), ids, vectors) for each run of rows of one cell and role, a tile at most."""
    keys = np.column_stack([batch.column(c).to_numpy() for c in ("size", "group", "shard", "role")])
    ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
    edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for begin, end in zip([0, *edges], [*edges, len(keys)], strict=True):
        for i in range(begin, end, TILE_ROWS):
            n = min(TILE_ROWS, end - i)
            yield tuple(keys[i].tolist()), ids[i: i + n], vectors.slice(i, n).flatten().to_numpy().reshape(n, -1).astype(np.int64)


def nearest_rows(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of `vectors` with the largest inner product for each query.

    Both tables have vec_id and embedding. Entries count as floor(64 * entry), so
    scores are exact; ties go to the smaller vec_id, and a query's own vec_id is no
    candidate. Left out are rows without vec_id and vectors that are null, empty or
    hold an entry that is null, not finite or 2^19 or more in size; vectors of
    different lengths aren't compared. Candidates that share a vec_id each take a
    rank. A query given more than once is asked once, with the smallest of its vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding").cast("array<double>")).alias("vector"))
        return rows.where("vec_id is not null and vector is not null").withColumn("size", F.size("vector"))

    candidates = usable(vectors)
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    groups = max(1, math.ceil(asked.count() / GROUP_ROWS))
    # Shards grow with the root of the table, as do their number and so the lists to merge.
    shards = max(1, math.ceil(math.sqrt(candidates.count()) / 16))

    def deal(parts: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    cells = asked.select("vec_id", "vector", "size", F.lit(0).alias("role"), deal(groups, "group").alias("group"), every(shards).alias("shard")).unionByName(
        candidates.select("vec_id", "vector", "size", F.lit(1).alias("role"), every(groups).alias("group"), deal(shards, "shard").alias("shard")))
    cell = ["size", "group", "shard"]
    cells = cells.repartition(*cell).sortWithinPartitions(*cell, "role", "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, current = None, [], None
        for batch in batches:
            for (*now, role), ids, rows in _runs(batch) if batch.num_rows else ():
                if now != key:
                    if current:
                        yield current.lists(key[2])
                    key, held, current = now, [], None
                if not role:
                    held.append((ids, rows))
                elif held or current:
                    if held:
                        current, held = _Cell(*(np.concatenate(x) for x in zip(*held, strict=True)), k), []
                    current.see(ids, rows)
        if current:
            yield current.lists(key[2])

    lists = cells.mapInArrow(search, "query_id long, shard int, best array<struct<order:long,vec_id:long>>").repartition("query_id")
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN).cast("int").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        shards = math.ceil(shards / FAN)
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("at", "row")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", (-F.col("row.order")).alias("score"))
