"""Measures whose 36-month history jumps to a new level and stays there.

A history is split where its two parts scatter least around their own means.
Splits are compared in whole numbers of millionths, so ties and the threshold
are decided exactly. This needs more digits than Spark's decimals have, so
the search runs in an Arrow-batched function that sees one history at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerfix.specs import MEASURE_KEY_COLUMNS, SLOT_COLUMNS

# Fewest values on either side of a shift.
SHORTEST_PART = 3
# How many residual deviations the two means must be apart.
THRESHOLD = 3


def find_shift(history: Sequence[Decimal]) -> int | None:
    """How many values precede the level shift of a history (oldest first), or None without one."""
    values = [int(v.scaleb(6)) for v in history]
    n, total = len(values), sum(values)
    older, best, gap, weight = sum(values[:SHORTEST_PART - 1]), None, 0, 1
    for k in range(SHORTEST_PART, n - SHORTEST_PART + 1):
        older += values[k - 1]
        # The parts' means are d / w apart, and a split explains d * d / (n * w) of all squares.
        d, w = n * older - k * total, k * (n - k)
        if best is None or d * d * weight > gap * gap * w:
            best, gap, weight = k, d, w
    if best is None:
        return None
    squares = n * sum(v * v for v in values) - total * total
    rest = squares * weight - gap * gap  # n * weight times the squares left within the parts
    return best if gap * gap * n * (n - 2) > THRESHOLD**2 * rest * weight else None


@F.pandas_udf(IntegerType())
def _shift_position(histories: pd.Series) -> pd.Series:
    return pd.Series([find_shift(h) for h in histories], dtype="Int32")


def _mean(values: Column, n: Column) -> Column:
    total = F.aggregate(values, F.lit(0).cast("decimal(38,6)"), lambda t, v: (t + v["value"]).cast("decimal(38,6)"))
    return total.cast("double") / n


def find_measure_level_shifts(measures: DataFrame) -> DataFrame:
    """Measure rows with a level shift, repeats kept: the slot where the newer level starts, and both means.

    Null slots are skipped. Histories of fewer than six values and constant ones have no shift.
    """
    slots = F.array(*(
        F.struct(F.lit(i).alias("slot"), F.col(SLOT_COLUMNS[i - 1]).alias("value")) for i in range(len(SLOT_COLUMNS), 0, -1)))
    rows = measures.select(*MEASURE_KEY_COLUMNS, F.filter(slots, lambda s: s["value"].isNotNull()).alias("history"))
    values = F.col("history.value")
    able = rows.where((F.size("history") >= 2 * SHORTEST_PART) & (F.array_min(values) < F.array_max(values)))
    k, n = F.col("k"), F.size("history")
    return able.withColumn("k", _shift_position(values)).where(k.isNotNull()).select(
        *MEASURE_KEY_COLUMNS, F.get("history", k)["slot"].alias("shift_slot"),
        _mean(F.slice("history", F.lit(1), k), k).alias("mean_before"),
        _mean(F.slice("history", k + 1, n - k), n - k).alias("mean_after"))
