"""Streams fed in several landings with a restart in between end where the
batch jobs end, and replays add nothing."""

from __future__ import annotations

import collections
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerfix.operators.measures import valid_measure_rows
from ledgerfix.operators.registry import loads_as_registry_rows, successful_requests, upsert_load_registry
from ledgerfix.operators.validate import find_malformed_records
from ledgerfix.sources.tables import Tables
from ledgerfix.streaming import requests as sr
from ledgerfix.streaming import staging as ss
from ledgerfix.streaming.sinks import batch_ids, write_batch
from tests.conftest import as_bag, data_dir


def land(df, folder, parts, key):
    """Writes `df` as `parts` files split on `key`, one subfolder per landing."""
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"landing-{i}")
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_into(spark, src_paths, dst):
    for p in src_paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dst)


def test_registry_and_hourly_streams(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    runs_in, reqs_in = os.path.join(scratch, "runs"), os.path.join(scratch, "reqs")
    out_r, chk_r = os.path.join(scratch, "r"), os.path.join(scratch, "rchk")
    out_h, chk_h = os.path.join(scratch, "h"), os.path.join(scratch, "hchk")
    run_parts = land(t.subprocess_log, os.path.join(scratch, "rl"), 3, F.col("run_id"))
    ordered = t.semaforo.withColumn("__b", F.ntile(3).over(Window.orderBy("id")))
    req_parts = []
    for b in (1, 2, 3):
        p = os.path.join(scratch, f"req-{b}")
        ordered.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(p)
        req_parts.append(p)
    for i in range(3):
        copy_into(spark, [run_parts[i]], runs_in)
        copy_into(spark, [req_parts[i]], reqs_in)
        runs = ss.read_table_stream(spark, runs_in, t.subprocess_log.schema, files_per_batch=1)
        sr.stream_registry_updates(runs, t.semaforo, t.registro_mensile, out_r, chk_r).awaitTermination()
        reqs = ss.read_table_stream(spark, reqs_in, t.semaforo.schema, files_per_batch=1)
        sr.stream_requests_per_hour(reqs, out_h, chk_h).awaitTermination()

    loads = loads_as_registry_rows(successful_requests(t.semaforo, t.subprocess_log))
    want = upsert_load_registry(t.registro_mensile, loads)
    got = sr.current_registry(spark, out_r, t.registro_mensile)
    assert as_bag(got.collect()) == as_bag(want.collect())

    import datetime as dt

    reqs = sorted({(r.id, r.tabella, r.ts_richiesta) for r in t.semaforo.collect()})
    latest, late = None, set()
    for rid, _, ts in reqs:
        if latest is not None and ts < latest - dt.timedelta(days=2):
            late.add(rid)
        latest = ts if latest is None else max(latest, ts)
    low, high = collections.Counter(), collections.Counter()
    for rid, tab, ts in reqs:
        w = (tab, ts.replace(minute=0, second=0, microsecond=0))
        high[w] += 1
        if rid not in late:
            low[w] += 1
    hourly = {(r.tabella, r.window_start): r.requests for r in sr.current_requests_per_hour(spark, out_h).collect()}
    assert set(hourly) <= set(high)
    assert all(low[w] <= hourly.get(w, 0) <= high[w] for w in high)
    closed = [(r.tabella, r.window_start, r.requests) for r in sr.closed_windows(spark, out_h).collect()]
    assert len(closed) == len({(t_, w) for t_, w, _ in closed})  # each window emitted once
    assert all(hourly[(t_, w)] == n for t_, w, n in closed)  # emitted counts are final
    horizon = max(ts for _, _, ts in reqs) - dt.timedelta(days=2)
    assert {(t_, w) for t_, w, _ in closed} == {w for w in hourly if w[1] + dt.timedelta(hours=1) <= horizon}


def test_small_files_share_a_batch(spark, scratch):
    """The number of batches follows the bytes that landed, not the number of files."""
    t = Tables(spark, data_dir("sf0.001"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "counts")
    t.reaex6.repartition(6).write.parquet(inbox)
    records = ss.read_staging_stream(spark, inbox)
    ss.stream_file_record_counts(records, out, os.path.join(scratch, "progress")).awaitTermination()
    assert len(batch_ids(spark, out)) == 1
    assert sum(r.records for r in ss.current_file_record_counts(spark, out).collect()) == t.reaex6.count()


def test_measure_records_of_small_files_are_decoded_in_one_batch(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "measures")
    t.reaex6.repartition(6).write.parquet(inbox)
    records = ss.read_staging_stream(spark, inbox)
    ss.stream_measure_corrections(records, t.semaforo, out, os.path.join(scratch, "progress")).awaitTermination()
    assert len(batch_ids(spark, f"{out}/rows")) == 1


def test_rows_of_an_interrupted_batch_are_not_delivered(spark, scratch):
    """Without the list of its failing files, nobody knows which rows of a batch may be delivered."""
    t = Tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "measures")
    records = ss.read_staging_stream(spark, t.path("reaex6"))
    ss.stream_measure_corrections(records, t.semaforo, out, os.path.join(scratch, "progress")).awaitTermination()
    write_batch(spark.read.parquet(f"{out}/rows/batch=0"), f"{out}/rows", 1)  # stopped before its failing files
    ss.publish_measure_corrections(spark, out)
    assert batch_ids(spark, f"{out}/published") == [0]
    rows = ss.delivered_measure_corrections(spark, out)
    want = valid_measure_rows(t.reaex6, t.semaforo)
    assert 0 < rows.count() == want.count()
