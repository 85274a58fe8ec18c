"""Language of documents by hyperdimensional profiles of letter triples.

Each letter has a random vector of +1 and -1. A triple of letters is bound by
multiplying the vectors of its letters, rotated by their places; a text is the
sum of its triples, and a language the sum of its texts at equal length. A text
gets the language whose vector is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.hashing import text_slices
from ledgerfix.llm.sampling import bounded_by_class, held_out

DIMENSIONS = 1024
# Documents of each language that its profile is built from.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
# Texts that are profiled together, and cells of the table of texts and their triples.
TEXT_ROWS = 1024
CELLS = 1 << 22
# Letters are dealt to so many vectors by code point; only rare ones share a vector.
VECTORS = 1021


@cache
def _letter_vectors() -> np.ndarray:
    """Vectors by place in the triple and letter; letter 0 is the gap between words."""
    letters = np.random.default_rng(11).choice(np.float32([-1, 1]), (VECTORS + 1, DIMENSIONS))
    return np.stack([np.roll(letters, 2 - place, axis=1) for place in range(3)])


@cache
def _letter_numbers() -> np.ndarray:
    """For each code point 0 if it isn't a letter, else the number of its vector."""
    return np.fromiter((1 + c % VECTORS if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint16, 0x110000)


def profile(texts: list[str | None]) -> np.ndarray:
    """The summed triples of each text, of length 1; all zeros without letters."""
    joined = " ".join(f" {(t or '').lower()} " for t in texts)
    codes = _letter_numbers()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    ends = np.cumsum([len((t or "").lower()) + 3 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(codes)]
    # A run of other characters counts as one gap; each text begins with a gap of its own.
    keep = np.flatnonzero((codes > 0) | (np.roll(codes, 1) > 0) | (np.diff(owner, prepend=-1) > 0))
    codes, owner = codes[keep], owner[keep]
    triples = (codes[:-2] << 20) | (codes[1:-1] << 10) | codes[2:]
    whole = (codes[1:-1] > 0) & (owner[:-2] == owner[2:])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    _add_triples(out, triples[whole], owner[:-2][whole])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _add_triples(out: np.ndarray, triples: np.ndarray, owner: np.ndarray) -> None:
    """Adds the vector of each triple to the row of its owner; owners rise. Takes fewer texts at a time if they have many triples."""
    seen, which = np.unique(triples, return_inverse=True)
    if len(out) > 1 and len(out) * len(seen) > CELLS:
        half = len(out) // 2
        cut = int(np.searchsorted(owner, half))
        _add_triples(out[:half], triples[:cut], owner[:cut])
        _add_triples(out[half:], triples[cut:], owner[cut:] - half)
        return
    first, second, third = _letter_vectors()
    counts = np.bincount(owner * len(seen) + which, minlength=len(out) * len(seen)).reshape(len(out), -1)
    for part in range(0, len(seen), 1024):
        s = seen[part: part + 1024]
        out += counts[:, part: part + 1024].astype(np.float32) @ (first[s >> 20] * second[(s >> 10) & 1023] * third[s & 1023])


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A profile for each language, from up to about `rows` labelled documents outside the held-out quarter."""
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null").where(~held_out())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text", rows=TEXT_ROWS):
                languages = np.array(part.column("lang").to_pylist())
                vectors = profile(part.column("text").to_pylist())
                for x in np.unique(languages):
                    sums[x] = sums.get(x, 0) + vectors[languages == x].sum(axis=0, dtype=np.float64)
        for x, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [str(x)] * DIMENSIONS, "at": range(DIMENSIONS), "value": total.round(3)})

    parts = bounded_by_class(known, "lang", "doc_id", rows).mapInArrow(add_up, "lang string, at long, value double")
    # Decimals add up to the same sum in any order.
    sums = parts.groupBy("lang", "at").agg(F.sum(F.col("value").cast("decimal(18,3)")).cast("double").alias("value"))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():
        out.setdefault(r.lang, np.zeros(DIMENSIONS))[r.at] = r.value
    return {x: out[x] / max(np.linalg.norm(out[x]), 1e-9) for x in sorted(out)}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, score being the cosine (0 if below).

    A null text, or one without letters, is `und` with score 0; so is every text if no profile is known.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    matrix = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", rows=TEXT_ROWS):
                vectors = profile(part.column("text").to_pylist())
                cosines = np.column_stack([vectors @ matrix.T, np.full(len(vectors), -2.0)])
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(profiles))
                score = cosines[np.arange(len(best)), best].clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(nearest, "doc_id long, lang_pred string, score double")
