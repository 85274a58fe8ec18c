"""Batch-keyed sink folders shared by the streaming jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {
    "string": StringType(), "boolean": BooleanType(), "int": IntegerType(), "bigint": LongType(),
    "decimal(24,6)": DecimalType(24, 6), "timestamp_ntz": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """A struct type from 'name type, ...' without needing a running session."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[typ.strip()]))
    return StructType(fields)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's output; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The batches whose output is complete; a batch that failed midway is written again when it is replayed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName().split("=", 1)[1]) for f in found)


def read_batches(
    spark: SparkSession, root: str, schema: StructType, after: int = -1, before: int | None = None
) -> DataFrame:
    """The output of every batch after and before the given ones, with its `batch` (empty when there is none)."""
    wanted = [b for b in batch_ids(spark, root) if b > after and (before is None or b < before)]
    if not wanted:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*[batch_path(root, b) for b in wanted])


def read_latest_batch(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame | None:
    """The output of the latest batch (below `before` if given), or None."""
    batches = [b for b in batch_ids(spark, root) if before is None or b < before]
    if not batches:
        return None
    return spark.read.schema(schema).parquet(batch_path(root, batches[-1])).select(*schema.fieldNames())


def read_current(
    spark: SparkSession, root: str, schema: StructType, key: list[str], before: int | None = None
) -> DataFrame:
    """The last row written for every key, where each batch wrote only the rows it changed."""
    values = [c for c in schema.fieldNames() if c not in key]
    rows = read_batches(spark, root, schema, before=before)
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("__last")).select(
        *key, "__last.*").select(*schema.fieldNames())
