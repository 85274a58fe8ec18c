"""New correction files for keys that loads dropped.

A load takes only the keys of the month before its request and drops those of
other months without a word. Such keys are written as new staging records, in
one file for each table and month, so that a load in the month after takes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.periods import previous_month_col
from ledgerfix.operators.decode import decode_keys
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerfix.operators.validate import malformed_reason
from ledgerfix.specs import ACCOUNTS, CUSTOMERS, KEY_LAYOUTS, RECORD_PREFIX, Entity


def encode_key(layout: str) -> Column:
    """The staging record of a decoded key: the layout's prefix, then its fields in their fixed widths."""
    fields = KEY_LAYOUTS[layout].fields
    return F.concat(F.lit(RECORD_PREFIX[layout]), *(F.rpad(F.col(f.name).cast("string"), f.length, " ") for f in fields))


def dropped_keys(staging: DataFrame, requests: DataFrame, entity: Entity, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct keys of real months that a load of the entity dropped for their month and none took.

    Files with a malformed record are not loaded, so nothing of them is dropped.
    """
    months = requests.where(F.col("tabella") == entity.code).groupBy("idFile").agg(
        F.collect_set(previous_month_col(F.to_date("ts_richiesta"))).alias("refs"))
    files, _ = broadcast_if_bounded(months, max_rows)
    records = staging.join(files, "idFile")
    failing = records.where(malformed_reason(entity.layout).isNotNull()).select("idFile").distinct().checkpoint()
    keys = decode_keys(records, KEY_LAYOUTS[entity.layout], keep=("idFile", "refs")).join(
        broadcast_if_bounded(failing, max_rows)[0], "idFile", "left_anti")
    month = F.col("PERIODO_RIF")
    real = keys.where(month.between(100001, 999912) & (month % 100).between(1, 12))
    taken = real.groupBy(*entity.key).agg(F.max(F.array_contains("refs", month)).alias("taken"))
    return taken.where(~F.col("taken")).drop("taken")


def build_recovery_files(staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(idFile, RecInput, DatiOut) of new files such as REAGDG_202503, which decode to exactly the dropped keys."""
    customers, accounts = (
        dropped_keys(staging, requests, entity, max_rows).select(
            F.concat_ws("_", F.lit(entity.code), F.col("PERIODO_RIF")).alias("idFile"),
            encode_key(entity.layout).alias("RecInput"), F.lit(None).cast("string").alias("DatiOut"))
        for entity in (CUSTOMERS, ACCOUNTS))
    return customers.unionByName(accounts)
