"""Overdue requests found by the stream equal a walk over both tables, however the streams are cut and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerfix.plans import folder
from ledgerfix.sources.tables import Tables
from ledgerfix.streaming.overdue import WAIT, overdue_requests, stream_overdue_requests
from ledgerfix.streaming.staging import read_table_stream
from tests.conftest import data_dir


def expected(requests, runs):
    latest = max(r.ts_richiesta for r in requests)
    return sorted({(r.id, r.tabella, r.idFile, r.ts_richiesta, r.ts_richiesta + WAIT) for r in requests
                   if r.ts_richiesta + WAIT <= latest
                   and not any(x.semaforo_id == r.id and x.ts_inizio <= r.ts_richiesta + WAIT for x in runs)})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_requests_equal_a_walk_over_both_tables(spark, scale):
    t = Tables(spark, data_dir(scale))
    want = expected(t.semaforo.collect(), t.subprocess_log.collect())
    assert sorted(map(tuple, folder.stream_overdue_requests(spark, data_dir(scale)).collect())) == want


def test_overdue_requests_are_reported_once_over_restarts(spark, scratch):
    start = dt.datetime(2025, 1, 1)
    hours = lambda n: start + dt.timedelta(hours=n)
    requests = [(i, "REAGDG", f"f{i}", hours(120 * i)) for i in range(24)]
    # Every third request has no run, every other third a run that is too late.
    runs = [(i, hours(120 * i + (1 if i % 3 == 1 else 5))) for i in range(24) if i % 3]
    tables = {"requests": (requests, "id long, tabella string, idFile string, ts_richiesta timestamp_ntz"),
              "runs": (runs, "semaforo_id long, ts_inizio timestamp_ntz")}
    path = lambda name: os.path.join(scratch, name)
    # Runs come long before their requests, then requests long before their runs.
    for landing in ({"requests": (0, 2), "runs": (0, 12)}, {"requests": (2, 20), "runs": (12, 13)}, {"requests": (20, 24), "runs": (13, 16)}):
        for name, (first, last) in landing.items():
            rows, schema = tables[name]
            spark.createDataFrame(rows[first:last], schema).coalesce(1).write.mode("append").parquet(path(name))
        streams = [read_table_stream(spark, path(name), spark.createDataFrame([], schema).schema) for name, (_, schema) in tables.items()]
        stream_overdue_requests(*streams, path("out"), path("checkpoint")).awaitTermination()
    found = [tuple(r) for r in overdue_requests(spark, path("out"), path("checkpoint")).collect()]
    assert sorted(found) == expected(*(spark.createDataFrame(*tables[name]).collect() for name in tables))
    reported = {r.id for r in spark.read.parquet(path("out")).collect()}
    assert reported and reported < {r[0] for r in found}
