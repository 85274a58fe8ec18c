"""Splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed quarter of documents that no model learns from (without a doc_id: false)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_by_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About `most` rows of every class, or all of a smaller one, chosen by a hash of `key`.

    The choice depends on the rows alone, so reruns agree. There are as many
    classes as distinct labels, which must be few (their counts are collected).
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    chosen = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < most / n))
    return rows.where(chosen)
