"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with `value` computed once for each row.

    The optimizer merges projections, and would otherwise compute a column that
    a lambda function names again for every element of the lambda's array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
