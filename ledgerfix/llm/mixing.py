"""Mixing sources to target weights without sorting documents.

Every document has a fixed random place from its hash. A source whose target
is 1.3 times its size is taken whole once, and then the documents whose place
is below a threshold once more. Thresholds come from histograms: the words of
each source are summed by the leading bits of the place, and only the bucket in
which the budget runs out is looked at again with further bits. A larger
budget always takes all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfix.sources.workspace import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# A place has 63 bits; each histogram looks at so many more of them.
PLACE_BITS = 63
LEVEL_BITS = 12
LEVELS = 3


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sizes: Mapping, weights: Mapping, budget: float, most: float) -> dict:
    """A target for each source in proportion to its weight, at most `most` times its size.

    What a source can't take goes to the others by weight, again and again. A
    source of weight 0, or without words, gets 0.
    """
    targets: dict = {}
    open_ = {s for s in sizes if sizes[s] > 0 and weights.get(s, 0) > 0}
    while open_:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= most * sizes[s]}
        if not full:
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        open_ -= full
    else:
        level = 0.0
    return {s: targets.get(s, level * weights[s] if s in open_ else 0.0) for s in sizes}


def _thresholds(sized: DataFrame, budgets: dict) -> dict:
    """For each source the place below which its documents hold about `budgets` words."""
    spark, inside = sized.sparkSession, {s: (0, float(b)) for s, b in budgets.items() if b > 0}
    for level in range(1, LEVELS + 1):
        if not inside:
            return {}
        shift = PLACE_BITS - level * LEVEL_BITS
        bounds = spark.createDataFrame([(s, p, b) for s, (p, b) in inside.items()], "source_ string, inside long, budget double")
        summed = sized.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("source_"))).where(
            F.shiftright("place", shift + LEVEL_BITS) == F.col("inside")
        ).groupBy("source_", "budget", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source_").orderBy("bucket"))
        edge = summed.withColumn("upto", upto).where("upto >= budget").groupBy("source_").agg(
            F.min_by(F.struct("bucket", "words", F.expr("budget - upto + words").alias("left")), "bucket").alias("at")).collect()
        inside = {r.source_: (r["at"].bucket, r["at"].left) for r in edge}
        whole = {r.source_: r["at"].words for r in edge}
    # The last bucket, in practice one document, is taken if that comes nearer to the budget.
    return {s: (p + (left > whole[s] / 2)) << (PLACE_BITS - LEVELS * LEVEL_BITS) for s, (p, left) in inside.items()}


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def _plan(sized: DataFrame, weights: Mapping[str | None, float] | None, share: float, most: int) -> DataFrame:
    """A row for each source: how often it is taken whole, and the place below which once more."""
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)} if weights is None else weights
    targets = share_budget(sizes, weights, share * sum(sizes.values()), most)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in order}
    below = _thresholds(sized, {s: targets[s] - whole[s] * sizes[s] for s in order})
    return F.broadcast(sized.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], whole[s], below.get(s, 0)) for s in order],
        "__source string, source_size long, target double, __whole long, __below long"))


def _sized(docs: DataFrame) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "source", word_count("text").alias("size"), _place().alias("place")).checkpoint()


def plan_mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each row of docs (doc_id, text, source, ...).

    The targets add up to `share` times the words of all sources, and none is
    above `most` times its source. `weights` names the weight of each source, null
    included; by default sources weigh 5, 2, 1, 5, ... in code point order, null
    last. There must be few enough sources to set weights for, as one total for
    each comes to the driver. Returns doc_id, source, size (words), source_size,
    target, copies and taken (copies * size). Rows equal in doc_id and text are
    taken alike; a text without words has size 0. A source without any is left out.
    """
    sized = _sized(docs)
    copies = F.col("__whole") + (F.col("place") < F.col("__below")).cast("long")
    return sized.join(_plan(sized, weights, share, most), F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = 1.5, most: int = 2) -> DataFrame:
    """The rows of `docs`, with all their columns, as often as the mix takes them."""
    plan = _plan(_sized(docs), weights, share, most).select("__source", "__whole", "__below")
    copies = F.col("__whole") + (_place() < F.col("__below")).cast("long")
    return docs.join(plan, docs["source"].eqNullSafe(plan["__source"])).withColumn("__copies", copies).where("__copies > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
