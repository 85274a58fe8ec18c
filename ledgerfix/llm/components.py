"""Connected components of an edge table, by alternating star contractions.

Every round hangs the neighbours of each node below the smallest node it can
see, so a component becomes a star around its smallest node after a number of
rounds that grows with the logarithm of its size. A node with very many
neighbours is only grouped with partial aggregates and joined, both of which
Spark splits; while the edges are few enough, the smallest neighbours are
broadcast instead. Each round is checkpointed on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.sources.workspace import checkpoint_dir


def connect(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of an edge, root being the smallest node reachable from it.

    Edges have no direction; null ends, loops and repeated edges add nothing.
    The root itself has a row too. Without edges the result is empty.
    """
    checkpoint_dir(edges.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    stars = edges.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    before = None
    while (now := _signature(stars)) != before:
        before, size = now, now[0]
        ends = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least, _ = broadcast_if_bounded(least, known_rows=2 * size)
        # Each edge is hung from its larger end alone, so the edges never outgrow those of the round before.
        hung = ends.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        nearest, _ = broadcast_if_bounded(least, known_rows=size)
        rest = hung.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = rest.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
