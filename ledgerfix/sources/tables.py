"""The input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Tables:
    """Lazily opens `<root>/<name>.parquet`.

    Reads are plain Parquet scans, so column pruning and the filters the jobs
    put on them (file id, month) are pushed into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def scan_correction_file(staging: DataFrame, file_id: str) -> DataFrame:
    """All records of one correction file, repeats kept and values unchanged.

    The file id is compared exactly; the equality is pushed to the Parquet
    scan, so only row groups that may hold the file are read.
    """
    return staging.where(F.col("idFile") == F.lit(file_id)).select("idFile", "RecInput", "DatiOut")
