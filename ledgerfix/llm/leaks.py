"""Benchmark passages inside documents, found by winnowed fingerprints.

A leak is a run of SPAN words that a document shares with a benchmark item (or
a whole item that is shorter). Both sides are reduced to fingerprints: of all
hashes of short word runs that fit into a span, the smallest is kept. Equal
spans keep equal fingerprints, so no shared span is missed. Documents that have
a fingerprint of the benchmark are looked at again: each fingerprint that they
share is extended to the spans that it stands for, and those are compared
word by word. Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.columns import let
from ledgerfix.operators.joins import broadcast_if_measured
from ledgerfix.sources.workspace import checkpoint_dir

SPAN = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Runs of digits, letters a-z (A-Z become these) and all characters beyond ASCII; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _runs(n: Column, length: int) -> Column:
    """Where runs of `length` of n words begin, from 1; none if there are too few words."""
    return F.when(n >= length, F.sequence(F.lit(1), F.greatest(n - (length - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))


def _span_prints(words: Column, span: int) -> Column:
    """The fingerprint of each span in order: the smallest hash of the runs of about half a span in it."""
    run = (span + 1) // 2
    hashes = F.transform(_runs(F.size(words), run), lambda i: F.xxhash64(F.slice(words, i, run)))
    return let(hashes, lambda h: F.transform(_runs(F.size(words), span), lambda i: F.array_min(F.slice(h, i, span - run + 1))))


def text_key(text: str) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def _search(docs: DataFrame, benchmark: DataFrame, span: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key, n_words) of every document, and (key, n_hit, item_ids) of every text with a shared span."""
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), words_of("text").alias("words")).where(
        F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(span))).checkpoint()
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # at most `span` numbers

    texts = docs.select(F.col("doc_id").cast("long"), text_key("text").alias("key"), words_of("text").alias("words"))
    if not spans:
        none = docs.sparkSession.createDataFrame([], "key string, n_hit long, item_ids array<string>")
        return texts.select("doc_id", "key", F.size("words").cast("long").alias("n_words")), none

    def prints(words: Column, n: int) -> Column:
        return F.transform(F.array_distinct(_span_prints(words, n)), lambda x: F.struct(F.lit(n).alias("span"), x.alias("print")))

    def passage(words: Column, start: Column, n: int) -> Column:
        return F.array_join(F.slice(words, start, n), " ")

    def passages_of(words: Column, n: int) -> Column:
        return F.transform(_runs(F.size(words), n), lambda i: passage(words, i, n))

    def each_span(rows: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, rows)

    signed = texts.select("doc_id", "key", let(F.col("words"), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.concat(*(prints(w, n) for n in spans)).alias("prints"))).alias("made")
    ).select("doc_id", "key", "made.*").checkpoint()
    own = {n: items.where(F.col("span") == n) for n in spans}
    known = each_span([x.select(F.inline(prints(F.col("words"), n))) for n, x in own.items()])
    passages = each_span([x.select("item_id", F.explode(passages_of(F.col("words"), n)).alias("passage")) for n, x in own.items()])
    known, passages = (broadcast_if_measured(x.distinct().checkpoint()) for x in (known, passages))
    shared = signed.select("key", F.inline("prints")).join(known, ["span", "print"]).groupBy("key").agg(
        F.collect_set(F.struct("span", "print")).alias("shared")).checkpoint()

    def suspected(words: Column, shared: Column, n: int) -> Column:
        """Spans of n words whose fingerprint is shared, as (start, end, passage)."""
        return let(F.transform(F.filter(shared, lambda x: x["span"] == n), lambda x: x["print"]), lambda own: F.transform(
            F.filter(F.when(F.size(own) > 0, F.transform(_span_prints(words, n), lambda x, i: F.struct(x.alias("print"), (i + 1).alias("start")))),
                     lambda x: F.array_contains(own, x["print"])),
            lambda x: F.struct(x["start"].alias("start"), (x["start"] + n).alias("end"), passage(words, x["start"], n).alias("passage"))))

    again = docs.select("text", text_key("text").alias("key")).join(broadcast_if_measured(shared), "key")
    hits = again.select("key", F.inline(let(words_of("text"), lambda w: F.concat(*(
        F.coalesce(suspected(w, F.col("shared"), n), F.array().cast("array<struct<start:int,end:int,passage:string>>")) for n in spans)))))
    # Runs that begin later never reach back, so covered words add up in order of their begin.
    covered = F.aggregate(
        F.array_sort("runs"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, x: F.struct(F.greatest(a["upto"], x["end"]).alias("upto"),
                              (a["n"] + F.greatest(x["end"] - F.greatest(a["upto"], x["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"].cast("long"))
    leaks = hits.join(passages, "passage").groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("runs"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    ).select("key", covered.alias("n_hit"), "item_ids").checkpoint()
    return signed.select("doc_id", "key", "n_words"), broadcast_if_measured(leaks)


def find_leaks(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every row of docs (doc_id, text, ...).

    n_hit counts the document's words that lie inside a shared span, item_ids are
    the items (item_id, text, ...) with such a span as sorted strings. An item of
    fewer than `span` words, but not none, must occur whole. Null texts have no
    words. An item without item_id still marks words, but can't be listed.
    """
    texts, leaks = _search(docs, benchmark, span)
    return texts.join(leaks, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """The rows of `docs`, with all their columns, that share no span with the benchmark."""
    _, leaks = _search(docs.select("doc_id", "text"), benchmark, span)
    leaks = leaks.select(F.col("key").alias("__key"))
    return docs.withColumn("__key", text_key("text")).join(leaks, "__key", "left_anti").drop("__key")
