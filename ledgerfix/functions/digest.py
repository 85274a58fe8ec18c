"""Digests that stand for whole rows, so that wide rows need not be shuffled to compare them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """128 bits that are equal for rows with equal values in `columns`, and practically only for those.

    Spark's hash skips nulls, so every value goes in with a flag that says whether it is null.
    """
    marked = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(*(F.xxhash64(F.lit(seed), *marked).alias(f"h{seed}") for seed in (1, 2)))
