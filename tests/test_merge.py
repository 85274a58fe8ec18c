"""Merged master snapshots hold every stored row once, marked with its latest load."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from ledgerfix.plans import folder
from ledgerfix.plans.merge import mark_corrected, merge_into_monthly_masters
from ledgerfix.sources.tables import Tables
from tests.conftest import data_dir


def test_each_stored_row_stays_once(spark):
    master = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 1, "out"), ("b", 1, None)], "k string, m int, v string")
    corrected = spark.createDataFrame(
        [("a", 1, "x", 5), ("a", 1, "x", 7), ("a", 1, "x", 7), ("b", 1, None, 3)], "k string, m int, v string, request_id long")
    got = collections.Counter(tuple(r) for r in mark_corrected(master, corrected).collect())
    assert got == collections.Counter({("a", 1, "x", 7): 2, ("a", 1, "out", None): 1, ("b", 1, None, 3): 1})


def test_merge_into_masters(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    targets = {c: os.path.join(scratch, c) for c in ("REAGDG", "READDR", "REAATN", "REAATR")}
    summary = {r.tabella: r for r in merge_into_monthly_masters(folder._inputs(t), targets).collect()}
    merged = spark.read.parquet(targets["REAGDG"])
    untouched = merged.where(F.col("corrected_by").isNull()).drop("corrected_by")
    corrected_keys = merged.where(F.col("corrected_by").isNotNull()).select("BANCA", "NDG", "PERIODO_RIF").distinct()
    expected_untouched = t.reagdg.join(corrected_keys, ["BANCA", "NDG", "PERIODO_RIF"], "left_anti").select(
        *t.reagdg.columns)
    assert untouched.exceptAll(expected_untouched).count() == 0
    assert expected_untouched.exceptAll(untouched).count() == 0
    assert summary["REAGDG"].merged_rows == merged.count()
    assert summary["REAGDG"].corrected_rows > 0
    assert all(r.merged_rows == r.master_rows for r in summary.values())
