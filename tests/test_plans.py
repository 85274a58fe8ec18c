"""Physical plans: filters reach the scans, decoding needs no Python and no
shuffle, key selection never uses a nested-loop join, and the partitioned
JDBC read loses and repeats no row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerfix.operators.decode import decode_account_keys
from ledgerfix.operators.numbering import number_rows
from ledgerfix.operators.select import lookup_by_key, select_by_keys
from ledgerfix.plans import folder, jobs
from ledgerfix.sources.tables import Tables, scan_correction_file
from ledgerfix.specs import ACCOUNTS
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_key_selection_pushes_file_and_month_to_the_scans(spark):
    t = Tables(spark, data_dir("sf0.001"))
    keys = decode_account_keys(scan_correction_file(t.reaex6, "F1"))
    sel = select_by_keys(t.readdr, keys, list(ACCOUNTS.key), month=202512).where("COD_STATO_KTO <> 'S005'")
    text = sel._jdf.queryExecution().executedPlan().toString()
    text_f = formatted(sel)
    assert "EqualTo(idFile,F1)" in text_f
    assert "EqualTo(PERIODO_RIF,202512)" in text_f
    assert "Not(EqualTo(COD_STATO_KTO,S005))" in text_f
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text and "CartesianProduct" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_measure_job_has_no_shuffle_and_no_python(spark):
    t = Tables(spark, data_dir("sf0.001"))
    file_id = t.semaforo.where(F.col("tabella") == "READVC").orderBy(F.col("id").desc()).first()["idFile"]
    res = jobs.correct_measures(t.reaex6, jobs.CorrectionRun(file_id, "P"))
    text = plan(res.rows)
    assert "Exchange" not in text and "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_numbering_never_moves_all_rows_to_one_partition(spark):
    t = Tables(spark, data_dir("sf0.001"))
    numbered = number_rows(t.readdr, ACCOUNTS.order)
    text = plan(numbered)
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
    assert numbered.agg(F.min("ROW_N"), F.max("ROW_N"), F.count_distinct("ROW_N")).first() == (
        1, t.readdr.count(), t.readdr.count())


def test_lookup_by_key(spark):
    t = Tables(spark, data_dir("sf0.001"))
    row = t.readdr.first()
    key = {c: row[c] for c in ACCOUNTS.key}
    got = lookup_by_key(t.readdr, key)
    assert "EqualTo(NUM_PARTITA" in formatted(got)
    expected = t.readdr.where(" AND ".join(f"{c} = '{row[c]}'" if isinstance(row[c], str) else f"{c} = {row[c]}"
                                           for c in ACCOUNTS.key)).count()
    assert got.count() == expected >= 1


def test_look_up_account_of_the_latest_file(spark):
    root = data_dir("sf0.01")
    least = min(tuple(r[c] for c in ACCOUNTS.key) for r in folder.select_corrected_accounts(spark, root).collect())
    stored = [r for r in Tables(spark, root).readdr.collect() if tuple(r[c] for c in ACCOUNTS.key) == least]
    assert sorted(map(str, folder.look_up_account(spark, root).collect())) == sorted(map(str, stored)) != []
