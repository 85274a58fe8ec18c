"""Near copies of documents, found with compressed min-hash registers.

A document is the set of its distinct runs of five words. Two documents are
linked when their sets overlap by 75% of their union or more. The work is:

1. Every text is hashed once into its set size, a digest of the set and a
   HyperMinHash sketch: the hashes are dealt over buckets and each bucket
   keeps the smallest one as a count of leading zeros and ten further bits.
   Buckets that a short text leaves empty take a minimum over all its hashes
   under a function of their own, so short texts get full sketches too.
2. Equal sets are folded to one node. Bands of four registers are the keys
   under which nodes meet.
3. First each node is compared by sketch with the smallest node of each of its
   bands, and linked to the most similar of these. Then only nodes that meet and
   are still in different components are compared, in blocks of bounded size,
   so large groups of near copies don't yield all their pairs.
4. Each pair whose estimated overlap is near the limit or above is confirmed
   on the full sets, which are hashed again for the documents concerned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.blocks import deal_parts, gather, node_pairs, row_pairs, whole_blocks, with_every_part
from ledgerfix.llm.components import connect
from ledgerfix.llm.hashing import hash_runs, hash_words, mix, text_slices
from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.operators.numbering import number_rows
from ledgerfix.sources.workspace import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
REGISTERS = 256
MANTISSA_BITS = 10
BAND_ROWS = 4
BANDS = 32
# How far an estimate may fall short of the true overlap: about 3.7 standard deviations at the limit.
MARGIN = 0.10
# Sets are copied to every executor if each has more pairs than this and they have at most so many bytes together.
PAIRS_A_SET = 4
BROADCAST_BYTES = 16 << 20
# Chance that registers of different minima are equal: the same leading zeros and mantissa.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a sorted array of distinct 64-bit hashes (not empty)."""
    bits = np.uint64(64 - REGISTERS.bit_length() + 1)
    bucket = (hashes >> bits).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = np.zeros(REGISTERS, np.uint64)
    least[bucket[first]] = hashes[first] << np.uint64(REGISTERS.bit_length() - 1)
    if len(first) < REGISTERS:
        empty = np.ones(REGISTERS, bool)
        empty[bucket[first]] = False
        factors = mix(np.flatnonzero(empty).astype(np.uint64) + np.uint64(1)) | np.uint64(1)
        folded = hashes ^ (hashes >> np.uint64(32))
        lowest = np.full(len(factors), ~np.uint64(0))
        for part in np.array_split(folded, -(-len(folded) // 4096)):
            np.minimum(lowest, (part[None, :] * factors[:, None]).min(axis=1), out=lowest)
        least[empty] = lowest
    zeros = (64 - np.frexp(least.astype(np.float64))[1]).clip(0, 63)
    mantissa = (least << (zeros.astype(np.uint64) + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros.astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in text_slices(batch, "text"):
        runs, at = hash_runs(*hash_words(part.column("text")), SHINGLE_WORDS)
        yield part, [np.unique(runs[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "sketch"])


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
    salts = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = _registers(batch.column("sketch"))[:, : BANDS * BAND_ROWS].astype(np.uint64)
        keys = mix(((rows.reshape(-1, BANDS, BAND_ROWS) + np.uint64(1)) * factors).sum(axis=2) ^ mix(salts + np.uint64(1)))
        keys = keys - keys % np.uint64(BANDS) + salts  # a key tells the number of its band
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), batch.column("node").take(pa.array(np.repeat(np.arange(len(rows)), BANDS)))],
            ["band", "node"])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _overlap(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The estimated overlap of two sketches each, with chance collisions taken out."""
    return ((one == other).mean(axis=1) - COLLISION) / (1 - COLLISION)


def _sizes_allow(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can overlap enough: at best the smaller is part of the larger."""
    return 100 * np.minimum(one, other) >= PERCENT * np.maximum(one, other)


def _first_band(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of the first band in which two sketches each agree."""
    return (one == other)[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The estimated overlap of pairs of nodes that may be linked."""
    for batch in batches:
        size, other_size = (batch.column(c).to_numpy() for c in ("size", "other_size"))
        batch = batch.filter(pa.array(_sizes_allow(size, other_size)))
        if batch.num_rows:
            overlap = _overlap(_registers(batch.column("sketch")), _registers(batch.column("other_sketch")))
            near = overlap >= PERCENT / 100 - MARGIN
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).filter(pa.array(near)) for c in ("a", "b")), pa.array(overlap[near])], ["a", "b", "overlap"])


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All similar pairs of a block whose rows are in different components.

    A block of two parts only compares rows of different parts, as other blocks
    compare the rows of each part. A pair that meets in several bands is given in
    the first of them.
    """
    for table in whole_blocks(batches):
        node, root, part, alone, band, size = (
            table.column(c).to_numpy() for c in ("node", "root", "part", "alone", "band", "size"))
        rows, number = _registers(table.column("sketch")), band.view(np.uint64) % np.uint64(BANDS)
        for one, other in row_pairs(table):
            ok = (root[one] != root[other]) & (alone[one] | (part[one] != part[other])) & _sizes_allow(size[one], size[other])
            one, other = one[ok], other[ok]
            ok = _overlap(rows[one], rows[other]) >= PERCENT / 100 - MARGIN
            one, other = one[ok], other[ok]
            ok = _first_band(rows[one], rows[other]) == number[one]
            if ok.any():
                yield node_pairs(node, one[ok], other[ok])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("one"), batch.column("other"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            at = np.searchsorted(y, x)
            shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough; a pair of repeated ids may come more than once."""
    pairs = pairs.distinct().checkpoint()
    first, second = (pairs.select(F.col(end).alias("doc_id")).distinct().checkpoint() for end in ("a", "b"))
    wanted, _ = broadcast_if_bounded(first.union(second))
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full, "node long, shingles binary").checkpoint()
    size, count = sets.agg(F.coalesce(F.sum(F.length("shingles")), F.lit(0)), F.count("node")).first()
    known, number = broadcast_if_bounded(pairs)
    if number > PAIRS_A_SET * count and size <= BROADCAST_BYTES:
        # Few sets that belong to very many pairs are sent to the pairs.
        known, sets = pairs, F.broadcast(sets)
        one = sets
    else:
        one = sets.join(broadcast_if_bounded(first.withColumnRenamed("doc_id", "node"))[0], "node", "left_semi")
    both = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")).join(known, "b").join(
        one.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    return both.mapInArrow(_linked, "a long, b long").checkpoint()


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text, ...).

    Words are runs of anything but ASCII white space, with A-Z as a-z; a text
    of one to four words is one run. component_id is the smallest doc_id
    reachable over links, `kept` marks the document that has it. Texts that are
    null or have no words have size 0 and link with nothing. Rows that share a
    doc_id count as one document; a row without doc_id links with nothing, has
    no component_id and is kept.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, sketch binary").checkpoint()
    nodes = signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node")).checkpoint()
    first, _ = broadcast_if_bounded(nodes.withColumnRenamed("node", "doc_id"))
    own = signed.join(first, ["set_key", "doc_id"]).select(F.col("doc_id").alias("node"), "sketch", F.col("n_shingles").alias("size"))

    bands = own.select("node", "sketch").mapInArrow(_band_keys, "band long, node long")
    met = deal_parts(bands, "band", "node").checkpoint()
    meeting, _ = broadcast_if_bounded(met.select("node").distinct().checkpoint())
    sketches = own.join(meeting, "node", "left_semi").dropDuplicates(["node"]).checkpoint()

    # Each node and the smallest ones that it meets; the most similar of these is confirmed.
    pairs = met.where("low < node").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(sketches.withColumnRenamed("node", "b"), "b").join(
        sketches.select(F.col("node").alias("a"), F.col("sketch").alias("other_sketch"), F.col("size").alias("other_size")), "a")
    best = pairs.mapInArrow(_similar, "a long, b long, overlap double").groupBy("b").agg(F.max_by("a", F.struct("overlap", "a")).alias("a"))
    groups = connect(_confirm(best.select("a", "b"), docs))

    labelled = met.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = labelled.groupBy("band").agg(F.min("root").alias("low_root"), F.max("root").alias("high_root")).where("low_root < high_root")
    rest = with_every_part(labelled.join(mixed.select("band"), "band"), "band").drop("parts", "low")
    rest = gather(rest.join(sketches, "node"), "node")
    links = _confirm(rest.mapInArrow(_apart, "a long, b long"), docs)

    roots = connect(links.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    same = nodes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id"))
    return signed.drop("sketch").join(same, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _tell_apart(docs: DataFrame) -> DataFrame:
    """`docs` with an id of its own in `__row` for each different text; of rows equal in doc_id and text one stays.

    That is doc_id, but where several texts share one, all after the first get ids that no row has.
    """
    docs = docs.withColumn("__row", F.col("doc_id").cast("long"))
    repeated, n = broadcast_if_bounded(
        docs.where("__row is not null").groupBy(F.col("__row").alias("__id")).count().where("count > 1").select("__id").checkpoint())
    if not n:
        return docs
    once = docs.join(repeated, docs["__row"] == repeated["__id"], "left_anti")
    again = docs.join(repeated, docs["__row"] == repeated["__id"], "left_semi").withColumn(
        "__text", F.coalesce(F.sha2("text", 256), F.lit(""))).dropDuplicates(["__row", "__text"])
    texts = again.select("__row", "__text").checkpoint()
    first = texts.groupBy("__row").agg(F.min("__text").alias("__first"))
    others = number_rows(texts.join(first, "__row").where("__text > __first").drop("__first"), ["__row", "__text"], "__number")
    low, high = docs.agg(F.min("__row"), F.max("__row")).first()
    count = texts.count()
    start = high if high + count < 1 << 63 else low - count - 1
    others, _ = broadcast_if_bounded(others.withColumn("__new", F.col("__number") + F.lit(start)).drop("__number").checkpoint())
    again = again.join(others, ["__row", "__text"], "left").withColumn("__row", F.coalesce("__new", "__row"))
    return once.unionByName(again.select(once.columns))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that stay when one document of each group of near copies does.

    Different texts that share a doc_id are documents of their own. Rows without doc_id all stay.
    """
    checkpoint_dir(docs.sparkSession)
    rows = _tell_apart(docs)
    groups = near_copy_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    copies, _ = broadcast_if_bounded(groups.where("not kept").select(F.col("doc_id").alias("__id")).distinct().checkpoint())
    return rows.join(copies, rows["__row"] == copies["__id"], "left_anti").select(docs.columns)
