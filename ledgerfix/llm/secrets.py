"""Secrets in texts: three known forms, and strings that look random.

Known forms are matched by pattern. Other long strings are compared with two
character Markov models, one of random strings and one of ordinary identifiers;
a string whose log-likelihood ratio is high enough is reported too. Everything
is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.columns import let
from ledgerfix.llm.sampling import bounded_by_class

# Kind, pattern, what a text must contain to be searched at all, the group whose length counts, and the least length.
KNOWN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     "(?i)password|passwd|secret|token|api_?key", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", "AKIA", 0, 16),
    ("hex", r"[0-9a-f]+", "[0-9a-f]{32}", 0, 32),
]
KINDS = [k for k, *_ in KNOWN] + ["random"]
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Nats that each character of a string must speak for the random model on average.
LEAST_RATIO = 0.5
# Labelled strings of each class that the models count.
TRAINING_ROWS = 5_000


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings (text, is_random): digests of document ids in three alphabets, and identifiers made of words.

    The identifiers join three neighbouring words of a text by an underscore, a
    hyphen, a slash or capitals, or add a number, as names in code and paths do.
    """
    few = bounded_by_class(docs.select("doc_id", "text", F.lit(1).alias("one")), "one", "doc_id", TRAINING_ROWS)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = few.select(F.explode(F.array(
        digest, F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")))).alias("text"))
    words = F.filter(F.slice(F.split("text", "[^A-Za-z]+"), 2, 30), lambda w: F.length(w).between(2, 12))
    names = few.select("doc_id", words.alias("w")).where("size(w) >= 12").select(F.explode(F.array(
        F.array_join(F.slice("w", 1, 3), "_"), F.array_join(F.slice("w", 4, 3), "-"), F.array_join(F.slice("w", 7, 3), "/"),
        F.array_join(F.transform(F.slice("w", 10, 3), F.initcap), ""), F.upper(F.array_join(F.slice("w", 2, 3), "_")),
        F.array_join(F.slice("w", 5, 3), ""), F.concat_ws("_", F.get("w", F.lit(0)), F.col("doc_id") + 20_000_000),
        F.concat_ws("-", F.lit("2024"), F.lpad((F.col("doc_id") % 12 + 1).cast("string"), 2, "0"), F.col("doc_id") + 1_000_000_000),
        F.repeat(F.element_at(F.split(F.lit("- = _"), " "), (F.col("doc_id") % 3 + 1).cast("int")), 25))).alias("text"))
    return random.withColumn("is_random", F.lit(True)).unionByName(names.withColumn("is_random", F.lit(False)))


def train(samples: DataFrame) -> list[int]:
    """Log-likelihood ratios of each pair of symbols in thousandths, random against ordinary, row by row.

    Only counts of symbol pairs reach the driver. Pairs are counted from one up,
    so unseen ones, and models without samples, stay defined.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1))), lambda i: F.substr(F.col("text"), i, F.lit(2)))
    counts = samples.where("length(text) > 1").select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count().collect()
    n = len(SYMBOLS)
    tables = {True: [1.0] * (n * n), False: [1.0] * (n * n)}
    for kind, pair, count in counts:
        if all(c in SYMBOLS for c in pair):
            tables[kind][SYMBOLS.index(pair[0]) * n + SYMBOLS.index(pair[1])] += count
    rows = {k: [sum(t[i * n: i * n + n]) for i in range(n)] for k, t in tables.items()}
    return [round(1000 * (math.log(tables[True][i] / rows[True][i // n]) - math.log(tables[False][i] / rows[False][i // n])))
            for i in range(n * n)]


def randomness(text: Column, ratios: list[int]) -> Column:
    """Nats a symbol pair by which a string of SYMBOLS is likelier under the random model."""
    table = F.expr(f"array({','.join(map(str, ratios))})")
    places = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    total = lambda t: let(places, lambda p: F.aggregate(
        F.sequence(F.lit(0), F.size(p) - 2), F.lit(0).cast("long"),
        lambda a, i: a + F.get(t, F.get(p, i) * len(SYMBOLS) + F.get(p, i + 1))))
    return total(table) / 1000 / (F.length(text) - 1)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern as (start, kind, end, found), if the group has the least length."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches, with the matches, gives their places.
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), counted.alias("counted"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>").alias("out"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(x["counted"]) >= least, F.concat(a["out"], F.array(span))).otherwise(a["out"]).alias("out"))
    return F.aggregate(zipped, empty, step, lambda a: a["out"])


def find_secrets(docs: DataFrame, ratios: list[int]) -> DataFrame:
    """(doc_id, known, random) for every row of docs (doc_id, text, ...).

    Both are lists of (start, kind, end, found) in order of start, then kind, with
    kind as its place in KINDS; places are code points of the whole text, end
    exclusive. A random string that touches a known secret isn't repeated. Null
    texts have none.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    text = F.col("text")
    known = [F.when(text.rlike(needs), _spans(text, kind, pattern, group, least)).otherwise(none) for kind, pattern, needs, group, least in KNOWN]
    others = F.when(text.rlike(CANDIDATE), F.filter(
        _spans(text, "random", CANDIDATE, 0, 1), lambda x: randomness(x["found"], ratios) >= LEAST_RATIO)).otherwise(none)
    both = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.array_sort(F.concat(*known)).alias("known"), others.alias("others"))
    apart = F.filter("others", lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    return both.select("doc_id", "known", apart.alias("random"))


def list_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
