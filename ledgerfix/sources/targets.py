"""Correction targets: Parquet folders partitioned by file id.

A load replaces its file's partition and leaves the others alone, so
reloading a file never duplicates rows. Writing an empty result still
replaces the partition: the partition folder is overwritten with an empty,
schema-only file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerfix.specs import FILE_PARTITION_COLUMN


# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def partition_path(target: str, file_id: str, column: str = FILE_PARTITION_COLUMN) -> str:
    """The folder of a file's partition, with the characters escaped that partitioned writes escape."""
    name = "".join(f"%{ord(c):02X}" if c in ESCAPED or ord(c) < 32 else c for c in file_id)
    return f"{target.rstrip('/')}/{column}={name}"


def write_file_partition(
    df: DataFrame, target: str, file_id: str, column: str = FILE_PARTITION_COLUMN
) -> None:
    """Replaces file `file_id`'s partition of `target` with the rows of `df`.

    The new rows are written aside and replace the old ones when the write
    commits, so a write that fails leaves the partition as it was.
    """
    seen = Observation()
    rows = df.drop(column).observe(seen, F.count(F.lit(1)).alias("n"))
    write_partitions(rows.withColumn(column, F.lit(file_id)), target, column)
    if not seen.get["n"]:
        none = df.sparkSession.createDataFrame([], df.drop(column).schema)
        none.write.mode("overwrite").parquet(partition_path(target, file_id, column))


def write_partitions(df: DataFrame, target: str, column: str = FILE_PARTITION_COLUMN) -> None:
    """Replaces, in one job, the partitions of every file id present in `df`.

    Dynamic partition overwrite leaves files absent from `df` untouched. Rows are
    brought together by file first, so a partition gets few files; Spark splits
    the rows of a large file over several tasks.
    """
    (
        df.hint("rebalance", F.col(column)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )


def read_target(
    spark: SparkSession, target: str, schema: StructType, column: str = FILE_PARTITION_COLUMN
) -> DataFrame:
    """Reads a target back with its declared schema and column order.

    The explicit schema keeps file ids such as '01005' text; partition
    discovery would turn them into numbers.
    """
    return (
        spark.read.schema(schema)
        .option("basePath", target)
        .parquet(target)
        .select(*schema.fieldNames())
    )


def read_file_partition(
    spark: SparkSession, target: str, file_id: str, schema: StructType, column: str = FILE_PARTITION_COLUMN
) -> DataFrame:
    return read_target(spark, target, schema, column).where(F.col(column) == F.lit(file_id))
