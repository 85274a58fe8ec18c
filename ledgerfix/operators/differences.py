"""Values in which a downstream master differs from its source.

Most rows of two copies of a master are equal, so rows are first compared by
digest. Only keys whose digests disagree have their whole rows read again,
brought together and compared column by column. They are looked up by a hash of
the key, which is short enough to pick the rows where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.digest import row_digest
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, semi_join_bounded
from ledgerfix.specs import ACCOUNTS, CUSTOMERS, Entity

LOAD_DATE = "DATA_INS"
KEY_COLUMNS = ["BANCA", "NDG", "COD_UO", "NUM_PARTITA", "PERIODO_RIF"]
_NO_DATE = 2**31 - 1


def _age() -> Column:
    """Orders load dates from latest to earliest, rows without one last."""
    return F.coalesce(-F.unix_date(LOAD_DATE), F.lit(_NO_DATE))


def _both(source: DataFrame, master: DataFrame, entity: Entity) -> DataFrame:
    return source.select(F.lit(True).alias("in_source"), *entity.columns).unionByName(
        master.select(F.lit(False).alias("in_source"), *entity.columns))


def compare_keys(source: DataFrame, master: DataFrame, entity: Entity) -> DataFrame:
    """Keys that need attention: `missing` from the master, `extra` in it, or `contested`.

    A key is settled when all its rows with the latest load date, on both sides,
    have one digest. Where they don't, which row counts is left to the whole rows.
    """
    compared = [c for c in entity.columns if c not in (*entity.key, LOAD_DATE)]
    rows = _both(source, master, entity).select(
        *entity.key, "in_source", _age().alias("age"), row_digest(compared).alias("digest"))
    ends = []
    for side, here in (("source", F.col("in_source")), ("master", ~F.col("in_source"))):
        ends.append(F.min(F.when(here, F.struct("age", "digest")))["digest"].alias(f"{side}_low"))
        ends.append(F.max(F.when(here, F.struct(-F.col("age"), "digest")))["digest"].alias(f"{side}_high"))
    one_digest = (F.col("source_low") == F.col("source_high")) & (F.col("master_low") == F.col("master_high")) & (
        F.col("source_low") == F.col("master_low"))
    difference = F.when(F.col("master_low").isNull(), "missing").when(F.col("source_low").isNull(), "extra").when(
        ~one_digest, "contested")
    return rows.groupBy(*entity.key).agg(*ends).select(*entity.key, difference.alias("difference")).where(
        F.col("difference").isNotNull())


def changed_values(
    source: DataFrame, master: DataFrame, contested: DataFrame, entity: Entity, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """(key, column_name, master_value, source_value) of every value that differs between the rows that count.

    Of a key's rows on one side, the one with the latest load date counts; on a tie, the smallest.
    Keys that only share a contested key's hash have equal rows or are on one side only, and add nothing.
    """
    key = list(entity.key)
    key_hash = F.xxhash64(*key).alias("hash")
    rows = semi_join_bounded(
        _both(source, master, entity).dropna(subset=key).select("*", key_hash), contested.select(key_hash), ["hash"], max_rows)
    compared = [c for c in entity.columns if c not in (*key, LOAD_DATE)]
    whole = F.struct(_age().alias("age"), *compared)
    chosen = rows.groupBy("hash", *key).agg(
        F.min(F.when(F.col("in_source"), whole)).alias("s"), F.min(F.when(~F.col("in_source"), whole)).alias("m")
    ).where(F.col("s").isNotNull() & F.col("m").isNotNull())
    values = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"m.{c}").cast("string").alias("master_value"),
                 F.col(f"s.{c}").cast("string").alias("source_value"))
        for c in compared))
    return chosen.select(*key, F.inline(values)).where(~F.col("master_value").eqNullSafe(F.col("source_value")))


def find_differences(
    source: DataFrame, master: DataFrame, entity: Entity, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Missing and extra keys of one master, and each value that changed. Equal tables give no rows."""
    keys = compare_keys(source, master, entity).checkpoint()
    contested = F.col("difference") == "contested"
    nothing = F.lit(None).cast("string")
    alone = keys.where(~contested).select("*", *(
        nothing.alias(c) for c in ("column_name", "master_value", "source_value")))
    changed = changed_values(source, master, keys.where(contested), entity, max_rows).withColumn(
        "difference", F.lit("changed"))
    return alone.unionByName(changed).select(
        F.lit(entity.code).alias("tabella"), *(F.col(c) if c in entity.key else nothing.alias(c) for c in KEY_COLUMNS),
        "difference", "column_name", "master_value", "source_value")


def find_master_differences(
    customers: DataFrame, master_customers: DataFrame, accounts: DataFrame, master_accounts: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every customer and account value in which the masters differ from the source, as text."""
    return find_differences(customers, master_customers, CUSTOMERS, max_rows).unionByName(
        find_differences(accounts, master_accounts, ACCOUNTS, max_rows))
