"""Anomaly scores and applied corrections against a row-by-row computation."""

from __future__ import annotations

import collections
import math

from ledgerfix.operators.anomalies import score_measure_anomalies
from ledgerfix.operators.apply import apply_measure_corrections
from ledgerfix.operators.measures import valid_measure_rows
from ledgerfix.sources.tables import Tables
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION, MEASURE_SOURCE_COLUMNS, SLOT_COLUMNS
from tests.conftest import data_dir

OUT = ["idFile", "BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF", "CODICE", "TIPO_OPERAZIONE", "VALORE",
       "PERIODO_COMP"]


def bank(text):
    return int(text) if text is not None and text.lstrip("+-").isdigit() else None


def source_key(row):
    return (bank(row["BANCA"]), *[row[s] for s in MEASURE_KEY_TO_CORRECTION if s != "BANCA"])


def correction_key(row):
    return tuple(row[c] for c in MEASURE_KEY_TO_CORRECTION.values())


def test_scores_match_a_row_by_row_computation(spark):
    t = Tables(spark, data_dir("sf0.01"))
    valid = valid_measure_rows(t.reaex6, t.semaforo)
    history = collections.defaultdict(list)
    for r in t.readvc.collect():
        history[source_key(r)].extend(float(r[c]) for c in SLOT_COLUMNS if r[c] is not None)
    want = collections.defaultdict(list)
    for r in valid.collect():
        h = history.get(correction_key(r), [])
        n = len(h)
        mean = sum(h) / n if n else None
        std = math.sqrt(max(sum((x - mean) ** 2 for x in h) / (n - 1), 0.0)) if n > 1 else None
        z = (float(r.VALORE) - mean) / std if std else None
        want[(*[r[c] for c in OUT], n)].append((mean, std, z))
    got = collections.defaultdict(list)
    for r in score_measure_anomalies(valid, t.readvc).collect():
        got[(*[r[c] for c in OUT], r.history_n)].append((r.history_mean, r.history_std, r.z_score))
    assert set(got) == set(want)

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6,
                                                                                              abs_tol=1e-6))

    for k, values in want.items():
        for w, g in zip(sorted(values, key=str), sorted(got[k], key=str)):
            assert all(close(a, b) for a, b in zip(w, g)), (k, w, g)


def test_corrections_replace_the_slot_of_their_month(spark):
    t = Tables(spark, data_dir("sf0.01"))
    valid = valid_measure_rows(t.reaex6, t.semaforo)
    latest = {}
    for r in t.semaforo.where("tabella = 'READVC'").collect():
        latest[r.idFile] = max(latest.get(r.idFile, 0), r.id)
    corrections = valid.join(
        spark.createDataFrame(list(latest.items()), "idFile string, request_id long"), "idFile")
    fixes = collections.defaultdict(dict)
    for r in corrections.collect():
        if r.PERIODO_COMP is None:
            continue
        fixes[correction_key(r)].setdefault(r.PERIODO_COMP, []).append((r.request_id, r.VALORE))
    want = collections.Counter()
    for row in t.readvc.collect():
        months = fixes.get(source_key(row))
        if not months:
            continue
        vd = row.DATA_VA
        slots = [row[c] for c in SLOT_COLUMNS]
        changed = 0
        for i in range(len(SLOT_COLUMNS)):
            y, m = vd.year, vd.month - i
            while m < 1:
                y, m = y - 1, m + 12
            hits = months.get(y * 100 + m)
            if hits:
                slots[i] = max(hits)[1]
                changed += 1
        if changed:
            head = [row[c] for c in MEASURE_SOURCE_COLUMNS if c not in SLOT_COLUMNS and c != "DATA_VA"]
            want[(*head, *slots, row.DATA_VA, changed)] += 1
    got = collections.Counter(tuple(r) for r in apply_measure_corrections(corrections, t.readvc).collect())
    assert got == want and sum(want.values()) > 0
