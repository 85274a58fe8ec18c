"""Exact-size uniform samples of every correction file's records.

Each file of n records gets a uniform sample without replacement of
ceil(n/100) records. A file may hold a large share of all records, so its
sample is never drawn in one task: records are told apart by the stored file
and the row they stand in, and a run of rows of a stored file is a part. The
sample size of each correction file is split over the parts with a multivariate
hypergeometric draw (on the small table of counts by part), and each part then
draws its share among its own records by random keys. The result is an exactly
uniform sample of exactly the requested size. Parts and keys stay the same
however Spark splits the input, which may change from one scan to the next.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

# Rows of a stored file that make a part.
PART_ROWS = 1 << 20

_ALLOCATION = StructType([
    StructField("idFile", StringType()),
    StructField("__part", IntegerType()),
    StructField("__take", LongType()),
])


def sample_size(n: int, percent: float = 1.0) -> int:
    """ceil(n * percent / 100), at least one for a non-empty file."""
    return max(1, math.ceil(n * percent / 100)) if n > 0 else 0


def _allocator(seed: int, percent: float):
    def allocate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__part")
        counts = pdf["__n"].to_numpy(dtype=np.int64)
        k = sample_size(int(counts.sum()), percent)
        file_id = str(pdf["idFile"].iloc[0])
        rng = np.random.default_rng([seed, zlib.crc32(file_id.encode("utf-8"))])
        take = rng.multivariate_hypergeometric(counts, k) if k else np.zeros_like(counts)
        return pd.DataFrame({"idFile": file_id, "__part": pdf["__part"].astype("int32"), "__take": take})

    return allocate


def sample_records_for_review(
    staging: DataFrame, seed: int, percent: float = 1.0, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """ceil(n/100) records of every file drawn uniformly without replacement.

    `staging` must be read from stored files, as `spark.read` gives it.
    """
    stored, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    tagged = staging.select(
        "idFile", "RecInput", "DatiOut",
        F.hash(stored, F.floor(row / PART_ROWS)).alias("__part"),
        F.struct(F.xxhash64(F.lit(seed), stored, row).alias("u"), row.alias("row")).alias("__draw"),
    )
    counts = tagged.groupBy("idFile", "__part").agg(F.count(F.lit(1)).alias("__n"))
    allocation = counts.groupBy("idFile").applyInPandas(_allocator(seed, percent), _ALLOCATION)
    allocation, _ = broadcast_if_bounded(allocation.where(F.col("__take") > 0).checkpoint(), max_rows)
    # Only random numbers are ranked; the records up to each cut-off are then read from the input.
    draws = tagged.select("idFile", "__part", "__draw").join(allocation, ["idFile", "__part"])
    rank = F.row_number().over(Window.partitionBy("idFile", "__part").orderBy("__draw"))
    cuts = draws.withColumn("__rank", rank).where(F.col("__rank") == F.col("__take")).select(
        "idFile", "__part", F.col("__draw").alias("__last"))
    cuts, _ = broadcast_if_bounded(cuts.checkpoint(), max_rows)
    chosen = tagged.join(cuts, ["idFile", "__part"]).where(F.col("__draw") <= F.col("__last"))
    return chosen.select("idFile", "RecInput", "DatiOut")
