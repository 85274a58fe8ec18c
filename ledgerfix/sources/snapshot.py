"""Reading one month of a monthly master, from Parquet or over JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfix.sources.config import EntityConfig, apply_extra_filter


def snapshot(source: DataFrame, month: int, predicate: Column | str | None = None) -> DataFrame:
    """Rows of one month that satisfy the optional predicate, repeats kept.

    On Parquet the month equality and the predicate are pushed into the scan,
    and the read is split by file splits, so the result cannot depend on a
    configured partition count.
    """
    return apply_extra_filter(source.where(F.col("PERIODO_RIF") == F.lit(month)), predicate)


def read_source_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    month: int,
    split_column: str,
    num_partitions: int,
    predicate: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads one month of a relational source in `num_partitions` parallel ranges.

    The month and the predicate are put into the pushed-down query, so at most
    one snapshot leaves the database. Range bounds come from the stored split
    column itself (its min and max in that month): bounds only split rows,
    never filter them, so no row is lost or read twice whatever the count.
    """
    props = dict(properties or {})
    where = f"PERIODO_RIF = {int(month)}" + (f" AND ({predicate})" if predicate else "")
    query = f"(SELECT * FROM {table} WHERE {where}) src"
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table} WHERE {where}) b",
        properties=props,
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, query, properties=props)
    return spark.read.jdbc(
        url, query, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, int(num_partitions)), properties=props,
    )


def read_configured_source(
    spark: SparkSession, url: str, table: str, month: int, split_column: str, config: EntityConfig,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One month of a relational source, read with the partition count and predicate configured for its entity."""
    return read_source_partitioned(
        spark, url, table, month, split_column, config.num_partitions or 1, config.additional_where, properties)
