"""Quality scores of documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm import boosting
from ledgerfix.llm.hashing import hash_runs, hash_words, text_bytes, text_slices
from ledgerfix.llm.sampling import bounded_by_class, held_out
from ledgerfix.operators.joins import broadcast_if_bounded

# Labelled documents of each class that the trees are fitted on.
TRAINING_ROWS = 10_000
KEEP_FROM = 0.7

# Bytes counted together; bytes above 127 belong to letters in all but rare texts.
CLASSES = {
    "letters": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "white": [32, *range(9, 14)],
    "lines": [10],
    "stops": b".,;:?'\"-()",
    "marks": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "control": [*range(0, 9), *range(14, 32), 127],
}
FEATURES = [*CLASSES, "log_words", "word_bytes", "distinct_words", "distinct_pairs", "most_common_word", "repeats_next"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text: shares of bytes and words. Texts without words have zeros."""
    data, at = text_bytes(texts)
    words, firsts = hash_words(texts)
    pairs, pair_at = hash_runs(words, firsts, 2)
    member = np.zeros((256, len(CLASSES)))
    for k, members in enumerate(CLASSES.values()):
        member[list(members), k] = 1
    out = np.zeros((len(texts), len(FEATURES)))
    for i in range(len(texts)):
        own, n = words[firsts[i]: firsts[i + 1]], firsts[i + 1] - firsts[i]
        if not n:
            continue
        size = at[i + 1] - at[i]
        shares = np.bincount(data[at[i]: at[i + 1]], minlength=256) @ member / size
        counts = np.unique(own, return_counts=True)[1]
        two = pairs[pair_at[i]: pair_at[i + 1]]
        out[i] = [*shares, np.log(n), size * (1 - shares[3]) / n, len(counts) / n, len(np.unique(two)) / len(two),
                  counts.max() / n, (own[1:] == own[:-1]).mean() if n > 1 else 0]
    return out


def _over_texts(function: Callable[[np.ndarray], pa.Array], name: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), function(text_statistics(part.column("text")))], [*keep, name])
    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Fits the trees on labelled documents outside the held-out quarter.

    At most about `rows` documents of each class are used; `labels` has doc_id
    and quality (0 or 1; other values and nulls are skipped). Their statistics,
    a few numbers each, are what reaches the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
    chosen, _ = broadcast_if_bounded(bounded_by_class(known, "quality", "doc_id", rows).select("doc_id", "quality"))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("quality").cast("double"))
    fixed = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
    found = texts.mapInArrow(_over_texts(fixed, "x", ["quality"]), "quality double, x array<double>").collect()
    # Sorted, as the order in which rows arrive would change the last digits.
    found = sorted(found)
    return boosting.fit(np.array([r.x for r in found]).reshape(-1, len(FEATURES)), np.array([r.quality for r in found]))


def score_quality(docs: DataFrame, model: boosting.Trees) -> DataFrame:
    """(doc_id, score) for every row: the chance that the text would be labelled good.

    Null and empty texts are scored by the same trees, on statistics that are all 0.
    """
    score = _over_texts(lambda x: pa.array(model.score(x)), "score", ["doc_id"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: boosting.Trees, least: float = KEEP_FROM) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores `least` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(model.score(text_statistics(part.column("text"))) >= least))
    return docs.mapInArrow(keep, docs.schema)
