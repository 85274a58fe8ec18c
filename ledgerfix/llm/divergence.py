"""How far the sources of each language differ in the terms they use.

A CountVectorizer turns every document into an exact sparse vector of term
counts. One fit serves all languages: each term carries the language of its
document, so the least number of documents holds for each language by itself.
The vectors are summed by source, and two sources are compared over the terms
that either of them has; all terms that neither has differ by one amount.
Sources meet in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.sources.workspace import checkpoint_dir, remove_folder, work_folder

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30
# Added to every count, so that unseen terms have a share too.
SMOOTHING = 5
SHARES = 1_000_000_000
TOP_TERMS = 50
# Terms and sources of a block; two blocks of sources meet in one task.
BLOCK_TERMS = 16_384
BLOCK_SOURCES = 64
GROUP = ["lang", "source"]


def _tagged_terms() -> Column:
    """The terms of `text` after their language in hexadecimal, as in `6465:wort`, and some without a word.

    Terms are runs of letters a-z (A-Z become these) and of characters beyond ASCII.
    """
    plain = F.octet_length("text") == F.length("text")
    lower = F.when(plain, F.lower("text")).otherwise(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    gap = F.concat(F.lit("\n"), F.hex("lang"), F.lit(":"))
    return F.split(F.regexp_replace(F.concat(F.lit(" "), lower), F.lit(BETWEEN_TERMS), gap), "\n")


def _count_terms(docs: DataFrame, groups: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """(at, lang, term) of each kept term, `at` rising with language and term, and (lang, source, at, count) where it occurs."""
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "terms")
    numbers, _ = broadcast_if_bounded(groups)
    docs.join(numbers, GROUP).select("group", _tagged_terms().alias("terms")).write.parquet(folder)
    tagged = spark.read.parquet(folder)
    # The vectorizer fails where it keeps no term, so enough rows of an empty one are added.
    filler = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=(1 << 31) - 1).fit(
        tagged.select("terms").unionByName(filler))
    split = ((*tag.partition(":")[::2], i) for i, tag in enumerate(model.vocabulary))
    kept = sorted((bytes.fromhex(lang).decode(), term, i) for lang, term, i in split if term)
    terms = spark.createDataFrame(pa.table({
        "at": pa.array(range(len(kept)), pa.int32()), "index": pa.array([x[2] for x in kept], pa.int32()),
        "lang": pa.array([x[0] for x in kept], pa.string()), "term": pa.array([x[1] for x in kept], pa.string())})).checkpoint()
    vector = F.unwrap_udt("vector")
    entries = model.transform(tagged).select(
        "group", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("count"))))
    # Counts come as doubles, which hold whole numbers exactly.
    counts = entries.groupBy("group", "index").agg(F.sum("count").cast("long").alias("count"))
    counts = counts.join(terms.select("index", "at"), "index").join(numbers, "group").select(*GROUP, "at", "count").checkpoint()
    remove_folder(spark, folder)
    return terms.drop("index"), counts


def _share(count: Column) -> Column:
    """1 + floor(SHARES * (count + SMOOTHING) / (total + SMOOTHING * kept)), in whole numbers throughout."""
    smoothed = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARES).cast("decimal(10,0)")
    return F.when(F.col("kept") > 0, F.call_function("div", smoothed, (F.col("total") + SMOOTHING * F.col("kept")).cast("decimal(20,0)")) + 1)


def _distance(one: tuple, other: tuple, kept: int) -> int:
    """The summed differences of two sources' shares over `kept` terms.

    A source is (its terms in order, their shares, the share of all other terms).
    """
    (terms, shares, rest), (other_terms, other_shares, other_rest) = one, other
    at = np.searchsorted(other_terms, terms)
    both = np.zeros(len(terms), bool)
    if len(other_terms):
        both = other_terms[np.minimum(at, len(other_terms) - 1)] == terms
    met = other_shares[at[both]]
    neither = kept - len(terms) - len(other_terms) + len(met)
    return int(np.abs(shares[both] - met).sum() + np.abs(shares[~both] - other_rest).sum()
               + np.abs(other_shares - rest).sum() - np.abs(met - rest).sum() + neither * abs(rest - other_rest))


def _compare(block: pa.Table) -> pa.Table:
    """(lang, one, other, value) for the pairs of sources that meet in a block, the smaller name first."""
    names, parts, sources = [], [], []
    for batch in block.to_batches():
        names += batch.column("source").to_pylist()
        parts += batch.column("part").to_pylist()
        for terms, shares, rest in zip(batch.column("terms"), batch.column("shares"), batch.column("rest").to_pylist(), strict=True):
            sources.append((*(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in (terms, shares)), rest or 0))
    kept, alone = block.column("here")[0].as_py(), block.column("low")[0] == block.column("high")[0]
    order = sorted(range(len(names)), key=names.__getitem__)
    pairs = [(i, j) for at, i in enumerate(order) for j in order[at + 1:] if alone or parts[i] != parts[j]]
    return pa.table({
        "lang": pa.array([block.column("lang")[0].as_py()] * len(pairs), pa.string()),
        "one": pa.array([names[i] for i, _ in pairs], pa.string()), "other": pa.array([names[j] for _, j in pairs], pa.string()),
        "value": pa.array([_distance(sources[i], sources[j], kept) for i, j in pairs], pa.int64())})


def _pairs(shares: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, either way round."""
    slices = terms.groupBy("lang", F.floor(F.col("at") / BLOCK_TERMS).alias("slice")).agg(F.count("at").alias("here"))
    sparse = shares.groupBy(*GROUP, F.floor(F.col("at") / BLOCK_TERMS).alias("slice")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").cast("long").alias("at"), "share"))).alias("own"))
    # A language without kept terms has one empty slice, which gives each pair its 0.
    parts = F.ceil(F.count("source").over(Window.partitionBy("lang")) / BLOCK_SOURCES)
    dealt = groups.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("source"), F.col("parts")))
    rows = dealt.join(slices, "lang", "left").join(sparse, [*GROUP, "slice"], "left").select(
        *GROUP, "part", F.coalesce("slice", F.lit(0)).alias("slice"), F.coalesce("here", F.lit(0)).alias("here"),
        F.col("own.at").alias("terms"), F.col("own.share").alias("shares"), _share(F.lit(0)).alias("rest"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with")).withColumns(
        {"low": F.least("part", "with"), "high": F.greatest("part", "with")})
    found = rows.groupBy("lang", "slice", "low", "high").applyInArrow(_compare, "lang string, one string, other string, value long")
    found = found.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    either = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                               F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    return found.select("lang", "value", either.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of docs (text, lang, source, ...).

    Kept terms are those that at least `min_docs` documents of the language have. The
    share of a kept term in a source is 1 + floor(10^9 (count + 5) / (total + 5 kept)).
    Part `pair` has every other source of the language with the summed differences
    of their shares (0 without kept terms); part `term` has up to `top_terms` terms
    of the source whose share most exceeds the one in the whole language. Ranks
    follow falling values, ties the item's order. A null text, lang or source
    counts as empty. The vocabulary, but no document, passes through the driver.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    names = docs.select(*GROUP).distinct().withColumn("group", F.monotonically_increasing_id()).checkpoint()
    terms, counts = _count_terms(docs, names, min_docs)
    kept = terms.groupBy("lang").agg(F.count("at").alias("kept"))
    whole = counts.groupBy("lang", "at").agg(F.sum("count").alias("count"))

    def with_totals(groups: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
        totals = rows.groupBy(*keys).agg(F.sum("count").alias("total"))
        return groups.join(totals, keys, "left").join(kept, "lang", "left").fillna(0, ["total", "kept"])

    groups = with_totals(names.drop("group"), counts, GROUP).checkpoint()
    shares = counts.join(groups, GROUP).select(*GROUP, "at", _share(F.col("count")).alias("share"))
    usual = whole.join(with_totals(kept.select("lang"), whole, ["lang"]), "lang").select("at", _share(F.col("count")).alias("usual"))
    above = shares.join(usual, "at").where("share > usual").select(*GROUP, "at", (F.col("share") - F.col("usual")).alias("value"))

    def ranked(rows: DataFrame, item: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), item)))

    top = ranked(above, "at").where(F.col("rank") <= top_terms).join(terms.select("at", F.col("term").alias("item")), "at")
    pairs = ranked(_pairs(shares, groups, terms), "item")
    return reduce(DataFrame.unionByName, (
        rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, rows in (("pair", pairs), ("term", top))))
