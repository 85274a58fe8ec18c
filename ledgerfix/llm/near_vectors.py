"""Near-equal embeddings of one label, found by hashing to lattice points.

Random projections take the unit vectors to eight dimensions, where the nearest
point of the E8 lattice is their cell. In each of several projections a vector
is entered in its own cell and in the neighbouring ones that it is closest to;
vectors that meet in a cell are compared by cosine in double precision. Links are
counted where they are found, each in the first cell that its ends share, so a
group of near vectors needs no row for each of its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.blocks import deal_parts, gather, whole_blocks, with_every_part
from ledgerfix.llm.components import connect
from ledgerfix.llm.hashing import mix
from ledgerfix.sources.workspace import checkpoint_dir

COSINE = 0.98
TABLES = 4
# Neighbouring cells that a vector is entered in too.
PROBES = 2
# Size of a cell against a unit vector; vectors at the limit are 0.2 apart.
CELL = 0.4


@cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight halves with an even number of minus signs."""
    unit = np.eye(8)
    pairs = [s * unit[i] + t * unit[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([pairs, signs[signs.prod(axis=1) == 1] / 2])


def nearest_point(rows: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: integers of even sum, or such a point plus one half everywhere."""
    def even(rows: np.ndarray) -> np.ndarray:
        points = np.round(rows)
        rest = rows - points
        odd = np.flatnonzero(points.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        points[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return points
    whole, half = even(rows), even(rows - 0.5) + 0.5
    nearer = ((rows - whole) ** 2).sum(axis=1) <= ((rows - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(units: np.ndarray) -> np.ndarray:
    """The hashed cells of each unit vector, a column for each table and cell."""
    out, factors = [], mix(np.arange(1, 9, dtype=np.uint64))
    for table in range(TABLES):
        directions = np.random.default_rng([table, units.shape[1]]).normal(size=(units.shape[1], 8)) / np.sqrt(8)
        places = units @ directions / CELL
        own = nearest_point(places)
        closest = np.argsort(-(places - own) @ neighbours().T, axis=1, kind="stable")[:, :PROBES]
        for points in [own, *(own + neighbours()[closest[:, i]] for i in range(PROBES))]:
            doubled = np.round(2 * points).astype(np.int64).astype(np.uint64)
            out.append(mix((doubled * factors).sum(axis=1) + np.uint64(table + 1)))
    return np.column_stack(out)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes with a digest of label and vector; null for those that can't be compared."""
    for batch in batches:
        out, keys = [], []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            vector = None if label is None or not values.is_valid else values.values.to_numpy(zero_copy_only=False).astype(float)
            length = 0 if vector is None or not np.isfinite(vector).all() else np.abs(vector).max(initial=0)
            if length:
                vector = vector / length  # first by the largest entry, whose square may be out of range
                vector /= np.linalg.norm(vector)
            out.append(vector.tobytes() if length else None)
            keys.append(hashlib.blake2b(repr(label).encode() + b":" + out[-1], digest_size=16).digest() if length else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(out, pa.binary())],
            ["vec_id", "label", "same", "vector"])


def _matrices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and vectors of the rows that have the same number of dimensions."""
    values = column.to_pylist()
    sizes = np.array([len(x) for x in values])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer(b"".join(values[i] for i in at)).reshape(len(at), -1)


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the cells of each vector, in a fixed order for all vectors that share some."""
    for batch in batches:
        out: list = [None] * batch.num_rows
        for at, units in _matrices(batch.column("vector")):
            for i, own in zip(at, np.sort(cells(units).view(np.int64), axis=1), strict=True):
                out[i] = own
        yield batch.append_column("cells", pa.array(out, pa.list_(pa.int64())))


def _share_earlier(own: np.ndarray, cell: int) -> np.ndarray:
    """For every two rows of a block whether they also meet in a cell before this one."""
    rows, column = np.nonzero(own < cell)
    order = np.lexsort((rows, own[rows, column]))
    rows, values = rows[order], own[rows, column][order]
    met = np.zeros((len(own), len(own)), bool)
    for same in np.split(rows, np.flatnonzero(np.diff(values)) + 1):
        if len(same) > 1:
            met[np.ix_(same, same)] = True
    return met


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row the first one reachable over the links of a symmetric matrix."""
    root, before = np.arange(len(linked)), None
    while before is None or (root != before).any():
        before = root
        root = np.array([min(i, before[near].min(initial=i)) for i, near in zip(before, linked, strict=True)], np.int64)
        root = root[root]
    return root


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each row inside its block, and the row that those lead to."""
    for table in whole_blocks(batches):
        edges = np.flatnonzero(np.diff(table.column("block").to_numpy())) + 1
        for begin, end in zip([0, *edges], [*edges, table.num_rows], strict=True):
            block = table.slice(begin, end - begin)
            node, part, copies = (block.column(c).to_numpy() for c in ("node", "part", "copies"))
            own, cell = np.array(block.column("cells").to_pylist(), np.int64), block.column("cell")[0].as_py()
            for at, units in _matrices(block.column("vector")):
                linked = units @ units.T >= COSINE
                np.fill_diagonal(linked, False)
                if not block.column("alone")[0].as_py():
                    linked &= part[at][:, None] != part[at]
                if linked.any():
                    linked &= ~_share_earlier(own[at], cell)
                    some = np.flatnonzero(linked.any(axis=1))
                    root = _roots(linked)[some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[at][some]), pa.array(linked[some] @ copies[at]), pa.array(node[at][root])], ["node", "others", "near"])


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding, label, ...).

    Vectors of equal label, not null, are linked at a cosine of 0.98 or more;
    n_links counts the other rows that a row is linked with directly,
    component_id is the smallest vec_id reachable over links and `kept` marks the
    row that has it. Vectors that are null, empty or zero, or hold a null or
    non-finite entry, link with nothing; nor do rows without vec_id, which have
    no component_id and are kept. Vectors of different lengths aren't compared.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    read = rows.mapInArrow(_units, "vec_id long, label string, same binary, vector binary").checkpoint()
    nodes = read.where("vec_id is not null and same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).mapInArrow(_with_cells, "same binary, node long, copies long, label string, vector binary, cells array<long>").checkpoint()
    entries = nodes.select("node", "label", F.explode("cells").alias("cell")).select(F.xxhash64("cell", "label").alias("key"), "node", "cell")
    met = with_every_part(deal_parts(entries, "key", "node"), "key").select("node", "cell", "part", "alone", "block")
    links = gather(met.join(nodes.select("node", "copies", "vector", "cells"), "node"), "node").mapInArrow(
        _count_links, "node long, others long, near long").checkpoint()
    counts = links.groupBy("node").agg(F.sum("others").alias("others"))
    groups = connect(links, "node", "near")
    found = nodes.select("same", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    known = F.col("vec_id").isNotNull()
    return read.select("vec_id", "same").join(found, "same", "left").select(
        "vec_id", F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("root", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
