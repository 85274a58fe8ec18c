"""Merging corrected rows into the monthly master snapshots downstream.

Corrections re-extract rows of the masters, so the merged snapshot has every
stored row once, marked with the most recent OK request that selected it. It is
written to a new location: a snapshot is never overwritten while it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.counts import summarize_file_outcomes
from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.plans.requests import Inputs, request_keys, requested_months, requests_with_ref, rows_for_keys
from ledgerfix.specs import ENTITIES, STATUS_OK


def _whole_row(columns: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def mark_corrected(master: DataFrame, corrected: DataFrame) -> DataFrame:
    """The master's rows with `corrected_by`, the largest request id that selected the row.

    `corrected` has the master's columns plus `request_id`; rows are matched as a
    whole, which suits narrow tables such as attributes. Loads re-extract rows
    of the master, so each stored row stays exactly once: a row that a predicate
    kept out of a load, or that no load named, has null.
    """
    selected = corrected.groupBy(_whole_row(master.columns).alias("__row")).agg(
        F.max("request_id").cast("long").alias("corrected_by"))
    return master.withColumn("__row", _whole_row(master.columns)).join(selected, "__row", "left").drop("__row")


def mark_corrected_keys(master: DataFrame, keys: DataFrame, on: list[str], predicate: str | None) -> DataFrame:
    """As `mark_corrected`, for a master whose rows are selected by their own key.

    `keys` has the columns `on` and the request `id`. Only keys are moved to the
    master's rows while they fit a broadcast, so wide rows stay where they are.
    """
    last = keys.groupBy(*on).agg(F.max("id").cast("long").alias("__id"))
    side, _ = broadcast_if_bounded(last)
    selected = F.expr(predicate) if predicate and predicate.strip() else F.lit(True)
    return master.join(side, on, "left").select(*master.columns, F.when(selected, F.col("__id")).alias("corrected_by"))


def merge_into_monthly_masters(inputs: Inputs, targets: dict[str, str]) -> DataFrame:
    """Writes the merged customer, account and attribute snapshots; returns a summary.

    The summary has one row per entity: master rows, corrected rows kept and
    rows of the merged snapshot.
    """
    spark = inputs.staging.sparkSession
    outcomes = summarize_file_outcomes(inputs.staging, inputs.requests).select("id", "status")
    reqs = requests_with_ref(inputs.requests).join(outcomes, "id").checkpoint()
    masters = {
        "REAGDG": inputs.customers, "READDR": inputs.accounts,
        "REAATN": inputs.customer_attributes, "REAATR": inputs.account_attributes,
    }
    summary = []
    for code, master in masters.items():
        ok = reqs.where((F.col("tabella") == code) & (F.col("status") == STATUS_OK))
        keys = request_keys(inputs, code, ok)
        if ENTITIES[code].parent:
            rows = rows_for_keys(inputs, code, keys, requested_months(ok))
            merged = mark_corrected(master, rows.withColumnRenamed("id", "request_id"))
        else:
            merged = mark_corrected_keys(master, keys, list(ENTITIES[code].key), inputs.predicates.get(code))
        merged.write.mode("errorifexists").parquet(targets[code])
        written = spark.read.parquet(targets[code])
        stats = written.agg(
            F.count(F.lit(1)).alias("merged_rows"),
            F.count_if(F.col("corrected_by").isNotNull()).alias("corrected_rows"),
        ).first()
        summary.append((code, master.count(), int(stats["corrected_rows"]), int(stats["merged_rows"])))
    return spark.createDataFrame(
        summary, "tabella string, master_rows long, corrected_rows long, merged_rows long"
    )
