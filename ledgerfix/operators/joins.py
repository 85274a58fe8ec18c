"""Join helpers that broadcast only sides whose size has been checked.

A broadcast copies the side to every executor, so its cost grows with the
cluster. The check bounds the estimated bytes of the side: its row count
(counted, or a bound the caller already knows) times an estimated row width
taken from the schema, or the measured bytes of its values. Beyond the bound the join is left to a shuffle, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructType,
    TimestampNTZType, TimestampType,
)

# Largest estimated size of a side that may be broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Largest number of rows of a broadcast side, whatever their width.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Per-value size estimates; text keys in this domain are short codes.
_WIDTH = {StringType: 40, IntegerType: 4, DateType: 4, LongType: 8, TimestampType: 8,
          TimestampNTZType: 8, BooleanType: 1, DecimalType: 16}
_ROW_OVERHEAD = 16


def estimated_row_bytes(schema: StructType) -> int:
    return _ROW_OVERHEAD + sum(_WIDTH.get(type(f.dataType), 32) for f in schema.fields)


def fits_broadcast(
    rows: int, schema: StructType, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when `rows` rows of `schema` are small enough to broadcast."""
    return rows <= max_rows and rows * estimated_row_bytes(schema) <= max_bytes


def broadcast_if_bounded(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> tuple[DataFrame, int]:
    """Marks `df` for broadcast only when its estimated size is within bounds.

    The rows are counted unless the caller knows an upper bound
    (`known_rows`). Returns the side and its row count (or bound).
    """
    n = df.count() if known_rows is None else known_rows
    return (F.broadcast(df) if fits_broadcast(n, df.schema, max_rows, max_bytes) else df), n


def stored_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value of this type takes, the contents of texts and arrays included."""
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(kind, StructType):
        return sum((stored_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(0).cast("long"), lambda n, x: n + stored_bytes(x, kind.elementType)), F.lit(0)) + 16
    return F.lit(_WIDTH.get(type(kind), 16)).cast("long")


def broadcast_if_measured(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Marks `df` for broadcast only when the bytes of all its values, added up, are within bounds.

    For sides with texts or arrays, whose width the schema doesn't tell. They are read
    once for this, so a side that is costly to compute is best checkpointed before.
    """
    size = df.agg(F.sum(stored_bytes(F.struct("*"), df.schema) + _ROW_OVERHEAD)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def semi_join_bounded(
    big: DataFrame, keys: DataFrame, on: list[str], max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Rows of `big` whose `on` columns equal a row of `keys` (nulls never match).

    Repeated keys never multiply rows; repeated rows of `big` stay repeated.
    """
    side, _ = broadcast_if_bounded(keys.select(*on), max_rows, known_rows)
    return big.join(side, on=on, how="left_semi").select(*big.columns)
