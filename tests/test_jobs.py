"""Correction jobs on small hand-built tables: statuses, selection rules,
numbering, writes that replace a file's partition, and the queue."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledgerfix.operators.numbering import number_rows
from ledgerfix.operators.registry import upsert_load_registry
from ledgerfix.plans import jobs
from ledgerfix.sources.targets import read_target, write_file_partition
from ledgerfix.specs import STATUS_KO, STATUS_NO_DATA, STATUS_OK

AS_OF = dt.date(2001, 1, 15)  # corrects month 200012


def staging(spark, rows):
    return spark.createDataFrame(rows, "idFile string, RecInput string, DatiOut string")


def customers(spark):
    rows = [
        ("01005", "0000000000000042", "A", 200012, dt.date(2000, 12, 31)),
        ("01005", "0000000000000042", "A", 200012, dt.date(2000, 12, 31)),  # repeated source row
        ("01005", "0000000000000042", "A", 200011, dt.date(2000, 11, 30)),
        ("02000", "0000000000000042", "B", 200012, dt.date(2000, 12, 31)),  # same NDG, other bank
        ("01005", "0000000000000007", None, 200012, dt.date(2000, 12, 31)),
    ]
    return spark.createDataFrame(rows, "BANCA string, NDG string, INTESTAZIONE string, PERIODO_RIF int, DATA_VA date")


def key(bank, ndg, month):
    return f"01{bank}{ndg}{month}"


def run_customers(spark, recs):
    from ledgerfix.specs import Entity
    entity = Entity("REAGDG", "reagdg", "customer", ("BANCA", "NDG", "INTESTAZIONE", "DATA_VA", "PERIODO_RIF"),
                    key=("BANCA", "NDG", "PERIODO_RIF"), order=("NDG", "BANCA", "PERIODO_RIF"))
    run = jobs.CorrectionRun("F1", "P1", AS_OF)
    return jobs.correct_master(staging(spark, recs), customers(spark), entity, run)


def test_selects_last_month_without_multiplying(spark):
    recs = [("F1", key("01005", "0000000000000042", 200012), None)] * 2 + [
        ("F1", key("01005", "0000000000000042", 200011), None),    # stale
        ("F1", key("99999", "0000000000000042", 200012), None),    # unknown
        ("F1", key("01005", "'000000000000042", 200012), None),    # quote is data
        ("F2", key("01005", "0000000000000007", 200012), None),    # other file
    ]
    res = run_customers(spark, recs)
    assert res.status == STATUS_OK
    rows = res.rows.orderBy("ROW_N").collect()
    assert len(rows) == 2 and [r.ROW_N for r in rows] == [1, 2]
    assert all(r.BANCA == "01005" and r.PERIODO_RIF == 200012 for r in rows)
    assert all(r.num_competenza == 200012 and r.COD_ID_FILE_RETT == "F1" and r.ID_PROCESSO == "P1"
               and r.COD_ID_UTENTE_RETT is None for r in rows)


def test_statuses(spark):
    assert run_customers(spark, [("F1", key("01005", "0000000000000042", 200011), None)]).status == STATUS_NO_DATA
    assert run_customers(spark, []).status == STATUS_NO_DATA
    ko = run_customers(spark, [("F1", key("01005", "0000000000000042", 200012), None), ("F1", None, None)])
    assert ko.status == STATUS_KO and ko.rows.count() == 0
    ok_empty = run_customers(spark, [("F1", key("99999", "0000000000000042", 200012), None)])
    assert ok_empty.status == STATUS_OK and ok_empty.rows.count() == 0


def test_measures_job_keeps_every_record(spark):
    payload = ("PERIODO=200012;PTF_SPECCHIO=€1;PROVN=SRC;COD_PRODOTTO=P9;TIPO_OPERAZIONE=__0003;CANALE=F;"
               "PRODOTTO_COMM=;PORTAFOGLIO=S2;DESK_RENDICONTATIVO=D1;CODICE=M1;VALORE=-12.50")
    rec = "030100500007000000000000000000000123"
    res = jobs.correct_measures(staging(spark, [("M", rec, payload)] * 3), jobs.CorrectionRun("M", "P"))
    assert res.status == STATUS_OK and res.rows.count() == 3
    bad = jobs.correct_measures(staging(spark, [("M", rec, payload), ("M", rec, None)]), jobs.CorrectionRun("M", "P"))
    assert bad.status == STATUS_KO and bad.rows.count() == 0
    assert jobs.correct_measures(staging(spark, []), jobs.CorrectionRun("M", "P")).status == STATUS_NO_DATA


def test_numbering_does_not_depend_on_partitioning(spark):
    random.seed(7)
    rows = [(random.choice(["a", "b", None]), random.randint(0, 5), random.choice([None, "x", "é", "z"]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, t string")
    expected = sorted(rows, key=lambda r: tuple((v is not None, v) for v in (r[2], r[0], r[1])))
    for parts in (1, 3, 17):
        got = number_rows(df.repartition(parts), ["t"]).orderBy("ROW_N").collect()
        assert [r.ROW_N for r in got] == list(range(1, 401))
        assert [(r.k, r.n, r.t) for r in got] == expected


def test_numbering_restarts_per_group(spark):
    df = spark.createDataFrame([("g1", 3), ("g1", 1), ("g2", 2), ("g2", 2), ("g1", 2)], "g string, v int")
    got = sorted((r.g, r.v, r.ROW_N) for r in number_rows(df.repartition(3), ["v"], group=["g"]).collect())
    assert got == [("g1", 1, 1), ("g1", 2, 2), ("g1", 3, 3), ("g2", 2, 1), ("g2", 2, 2)]


def test_reload_replaces_the_file_partition(spark, scratch):
    target = os.path.join(scratch, "target")
    schema = "v int, COD_ID_FILE_RETT string"
    write_file_partition(spark.createDataFrame([(1, "01005"), (2, "01005")], schema), target, "01005")
    write_file_partition(spark.createDataFrame([(9, "7")], schema), target, "7")
    write_file_partition(spark.createDataFrame([(3, "01005")], schema), target, "01005")
    s = spark.createDataFrame([], schema).schema
    assert sorted(tuple(r) for r in read_target(spark, target, s).collect()) == [(3, "01005"), (9, "7")]
    write_file_partition(spark.createDataFrame([], schema), target, "01005")
    assert [tuple(r) for r in read_target(spark, target, s).collect()] == [(9, "7")]


def test_registry_upsert_is_idempotent(spark):
    cols = "provenienza string, tipo_caricamento string, banca string, tabella string, semaforo_id bigint"
    registry = spark.createDataFrame([("S", "M", "00101", "REAGDG", 5), ("S", "M", "00101", "REAGDG", 3)], cols)
    loads = spark.createDataFrame([("S", "M", "00101", "REAGDG", 4), ("S", "M", "00102", "READDR", 9)], cols)
    once = upsert_load_registry(registry, loads)
    twice = upsert_load_registry(once, loads)
    expected = [("S", "M", "00101", "REAGDG", 5), ("S", "M", "00102", "READDR", 9)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_numbering_splits_a_large_group_of_copies(spark):
    # Made-up rows: one row repeated 3000 times next to 1000 distinct rows.
    copies = spark.range(3000).select(F.lit("same").alias("k"), F.lit(1).alias("v"))
    others = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").cast("int").alias("v"))
    df = copies.unionByName(others).repartition(8)
    # Keep the sort's 8 range partitions visible: small data would otherwise be coalesced.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["k"])
        parts = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert numbered.agg(F.min("ROW_N"), F.max("ROW_N"), F.count_distinct("ROW_N")).first() == (1, 4000, 4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in parts) < 3000


def test_running_max_before_matches_a_scan(spark):
    from ledgerfix.operators.numbering import running_max_before

    random.seed(5)
    ids = random.sample(range(10_000), 600)
    rows = [(i, random.choice([None, random.randint(0, 1000)])) for i in ids]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = {r.id: r.before for r in running_max_before(df, "id", "v", "before").collect()}
    best, want = None, {}
    for i, v in sorted(rows):
        want[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_late_requests(spark):
    from ledgerfix.operators.registry import late_requests

    base = dt.datetime(2026, 1, 10, 12)
    rows = [(1, base), (2, base + dt.timedelta(days=3)), (2, base + dt.timedelta(days=3)),
            (3, base), (4, base + dt.timedelta(days=1, hours=1)), (5, base + dt.timedelta(days=4))]
    df = spark.createDataFrame(
        [(i, "READVC", f"F{i}", ts) for i, ts in rows], "id long, tabella string, idFile string, ts_richiesta timestamp_ntz")
    got = sorted((r.id, r.hours_behind) for r in late_requests(df).collect())
    assert got == [(3, 72.0)]
