"""Recovery files, the impact of corrections, and loads that fail, on rows written out by hand or changed on the way."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import statistics

from pyspark.sql import functions as F

from ledgerfix.operators import sampling
from ledgerfix.operators.anomalies import score_measure_anomalies
from ledgerfix.operators.apply import apply_measure_corrections, measure_correction_impact
from ledgerfix.operators.decode import decode_account_keys, decode_customer_keys
from ledgerfix.operators.recovery import build_recovery_files
from ledgerfix.plans import folder
from ledgerfix.sources.tables import Tables
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION, SLOT_COLUMNS
from tests.conftest import data_dir

STAGING = "idFile string, RecInput string, DatiOut string"
REQUESTS = "id long, tabella string, idFile string, ts_richiesta timestamp_ntz"


def test_recovery_files_hold_what_loads_dropped(spark):
    march, june = dt.datetime(2025, 3, 9), dt.datetime(2025, 6, 9)
    customer = lambda ndg, month: f"0100101{ndg:>16}{month}"
    account = lambda number, month: f"0200101 A 1 {number:<24}{month} and more"
    staging = [("f", customer("1", 202502), None), ("f", customer("2", 202501), None), ("f", customer("2", 202501), ""),
               ("f", customer("3", 202505), None), ("f", customer("4", 202513), None), ("g", customer("3", 202505), None),
               ("bad", customer("5", 202501), None), ("bad", None, None), ("a", account("x", 202504), None), ("a", account("y", 202505), None)]
    reqs = [(1, "REAGDG", "f", march), (2, "REAGDG", "g", june), (3, "REAGDG", "bad", march), (4, "READDR", "a", june), (4, "READDR", "a", june),
            (5, "REAATN", "f", june)]
    records = build_recovery_files(spark.createDataFrame(staging, STAGING), spark.createDataFrame(reqs, REQUESTS))
    assert sorted(map(tuple, records.collect())) == [
        ("READDR_202504", f"0200101 A 1 {'x':<24}202504", None), ("REAGDG_202501", customer("2", 202501), None)]
    assert [tuple(r) for r in decode_customer_keys(records.where("idFile like 'REAGDG%'")).collect()] == [
        ("REAGDG_202501", "00101", f"{'2':>16}", 202501)]
    assert [tuple(r) for r in decode_account_keys(records.where("idFile like 'READDR%'")).collect()] == [
        ("READDR_202504", "00101", " A 1 ", f"{'x':<24}", 202504)]


def test_recovery_files_are_taken_by_a_load_a_month_later(spark):
    t = Tables(spark, data_dir("sf0.01"))
    records = build_recovery_files(t.reaex6, t.semaforo).checkpoint()
    files = [r.idFile for r in records.select("idFile").distinct().collect()]
    assert files
    later = []
    for i, name in enumerate(files):
        year, month = int(name[-6:-2]), int(name[-2:])
        later.append((i, name[:6], name, dt.datetime(year + month // 12, month % 12 + 1, 10)))
    assert build_recovery_files(records, spark.createDataFrame(later, REQUESTS)).count() == 0


def test_impact_adds_up_to_the_difference_of_all_slots(spark):
    t = Tables(spark, data_dir("sf0.01"))
    corrections = folder.measure_corrections_by_request(t).checkpoint()
    total = lambda rows: sum((r[c] or 0 for r in rows for c in SLOT_COLUMNS), decimal.Decimal(0))
    changed = apply_measure_corrections(corrections, t.readvc).collect()
    keys = {tuple(r[c] for c in r.__fields__ if c not in SLOT_COLUMNS and c != "corrected_slots") for r in changed}
    stored = [r for r in t.readvc.collect() if tuple(r[c] for c in changed[0].__fields__ if c not in SLOT_COLUMNS and c != "corrected_slots") in keys]
    impact = measure_correction_impact(corrections, t.readvc).collect()
    assert sum(r.slots for r in impact) == sum(r.corrected_slots for r in changed) > 0
    assert sum(r.change for r in impact) == total(changed) - total(stored)
    assert all(r.change == r.new_total - r.old_total and r.filled <= r.slots for r in impact)
    assert len({(r.BANCA, r.COD_DATO, r.month) for r in impact}) == len(impact)


def test_scores_of_large_amounts_that_hardly_differ(spark):
    names = dict.fromkeys(MEASURE_KEY_TO_CORRECTION, "1")
    amounts = [decimal.Decimal(1_000_000_000) + decimal.Decimal(i % 2) / 10 for i in range(len(SLOT_COLUMNS))]
    source = spark.createDataFrame([names | dict(zip(SLOT_COLUMNS, map(str, amounts), strict=True))]).select(
        *names, *(F.col(c).cast("decimal(24,6)") for c in SLOT_COLUMNS))
    fix = dict.fromkeys(MEASURE_KEY_TO_CORRECTION.values(), "1") | {"BANCA": 1, "idFile": "f", "PERIODO_RIF": 202501, "PERIODO_COMP": 202501}
    rows = spark.createDataFrame([fix]).withColumn("VALORE", F.lit("1000000001").cast("decimal(24,6)"))
    got = score_measure_anomalies(rows, source).first()
    std = float(statistics.stdev(amounts))
    assert math.isclose(got.history_std, std, rel_tol=1e-5) and math.isclose(got.z_score, 0.95 / std, rel_tol=1e-5) and got.anomalous


def test_samples_keep_their_size_when_splits_change(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "staging")
    Tables(spark, data_dir("sf0.01")).reaex6.repartition(12).write.parquet(path)
    bounded, before = sampling.broadcast_if_bounded, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def split_anew(*args):
        out = bounded(*args)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        return out

    monkeypatch.setattr(sampling, "broadcast_if_bounded", split_anew)
    try:
        staging = spark.read.parquet(path)
        drawn = collections.Counter(r.idFile for r in sampling.sample_records_for_review(staging, seed=3).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    sizes = staging.groupBy("idFile").count().collect()
    assert drawn == {r.idFile: math.ceil(r["count"] / 100) for r in sizes}
