"""Numbering rows 1..n in one global order without a single-partition window.

`row_number()` over a window with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted by the full ordering, the
sorted result is checkpointed so partition contents can no longer change
(range bounds are sampled, so recomputing could move rows), and each row's
number is its position inside its partition plus the sizes of the partitions
before it. Only one row per partition (and group) travels to the broadcast
side, so the work stays distributed at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.sources.workspace import checkpoint_dir

_PART = "__part"
_POS = "__pos"


def full_order(columns: list[str], leading: list[str] | tuple[str, ...]) -> list[str]:
    """The leading columns, then every other column in table order."""
    lead = list(leading)
    return lead + [c for c in columns if c not in lead]


def number_rows(
    df: DataFrame,
    leading: list[str] | tuple[str, ...],
    column: str = "ROW_N",
    group: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Adds `column` = 1..n ordered by `leading` then the other columns.

    Ascending, nulls first; text compares by binary code points. Rows equal
    in every column are interchangeable. With `group`, numbering restarts at
    1 in every group. The result does not depend on how the input is split.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group = list(group)
    order = group + full_order(df.columns, [c for c in leading if c not in group])
    # Rows equal in every column are interchangeable; a unique tie-breaker lets
    # the range bounds split a large group of copies over several partitions.
    tied = df.withColumn("__tie", F.monotonically_increasing_id())
    ordered = tied.orderBy(*[F.col(c).asc_nulls_first() for c in order], F.col("__tie"))
    pinned = ordered.drop("__tie").checkpoint(eager=True)

    positioned = pinned.select(
        "*",
        F.spark_partition_id().alias(_PART),
        # monotonically_increasing_id = partition index << 33 | row index
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    # Rows of a group are contiguous and in order across partitions, so the
    # offset of (partition, group) is the size of the group in earlier partitions.
    sizes = positioned.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    if not group:
        before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, *group, "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    # One row per partition without groups (known exactly); with groups at most
    # partitions + groups rows, which is counted.
    known = None if group else pinned.rdd.getNumPartitions()
    side, _ = broadcast_if_bounded(offsets, known_rows=known)
    numbered = positioned.join(side, [_PART, *group], "inner")
    return numbered.select(
        *df.columns,
        (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).cast("long").alias(column),
    )


def running_max_before(df: DataFrame, order: str, value: str, column: str) -> DataFrame:
    """Adds `column` = the largest `value` over all rows earlier in `order`.

    Null for the first row. `order` must be unique. Computed like the row
    numbers: rows are range-sorted and pinned, each partition's maximum is
    carried forward over the (few) partition maxima, and a window inside each
    partition finishes the prefix, so no task holds more than one partition.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.orderBy(F.col(order).asc_nulls_first()).checkpoint(eager=True)
    tagged = pinned.select("*", F.spark_partition_id().alias(_PART))
    maxima = tagged.groupBy(_PART).agg(F.max(value).alias("__part_max"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(_PART, F.max("__part_max").over(earlier).alias("__carried"))
    inside = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select("*", F.max(value).over(inside).alias("__within"))
    side, _ = broadcast_if_bounded(carried, known_rows=pinned.rdd.getNumPartitions())
    joined = within.join(side, _PART, "inner")
    best = F.when(F.col("__carried").isNull(), F.col("__within")).when(
        F.col("__within").isNull(), F.col("__carried")).otherwise(F.greatest("__carried", "__within"))
    return joined.select(*df.columns, best.alias(column))
