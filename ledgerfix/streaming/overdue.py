"""Load requests that no run picked up in time, reported while requests and runs keep arriving.

Both streams meet in one small state for each request. It is kept until the
watermark passes the request's deadline, when no run in time can arrive any
more; the request is then reported, or not, once and for all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerfix.sources.workspace import path_exists
from ledgerfix.streaming.sinks import schema_of

WAIT = dt.timedelta(hours=2)
# The request and its first run; times are microseconds since 1970.
STATE = "id long, tabella string, idFile string, asked long, started long"
REPORT_SCHEMA = schema_of("id bigint, tabella string, idFile string, ts_richiesta timestamp_ntz, deadline timestamp_ntz")


def _micros(wait: dt.timedelta) -> int:
    return wait // dt.timedelta(microseconds=1)


def _follower(wait: int):
    """Keeps a request's state and gives it out when its deadline has passed without a run."""

    def follow(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _, table, file, asked, started = state.get if state.exists else (None,) * 5
        if state.hasTimedOut:
            state.remove()
            if started is None or started > asked + wait:
                yield pd.DataFrame({"id": [key[0]], "tabella": [table], "idFile": [file], "asked": [asked], "started": [started]})
            return
        for rows in events:
            requests, runs = rows[rows["asked"].notna()], rows["started"].dropna()
            if len(requests):
                table, file, asked = requests["tabella"].iloc[0], requests["idFile"].iloc[0], int(requests["asked"].iloc[0])
            if len(runs):
                started = min(int(runs.min()), started if started is not None else int(runs.min()))
        state.update((int(key[0]), table, file, asked, started))
        if asked is not None:  # a run may arrive before its request, and then waits for it
            state.setTimeoutTimestamp(max((asked + wait) // 1000, state.getCurrentWatermarkMs() + 1))

    return follow


def stream_overdue_requests(
    requests: DataFrame, runs: DataFrame, output: str, checkpoint: str, wait: dt.timedelta = WAIT,
    lateness: str = "30 days", trigger: dict | None = None,
) -> StreamingQuery:
    """Appends every request to `output` once that had no run within `wait`, when the watermark passes its deadline.

    The watermark follows the stream that is further behind. Rows more than `lateness`
    behind the latest one of their stream may be ignored.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    timed = lambda rows, c: rows.withColumn("at", F.col(c).cast("timestamp")).withWatermark("at", lateness)
    asked = timed(requests, "ts_richiesta").select(
        "id", "at", "tabella", "idFile", F.unix_micros("at").alias("asked"), nothing("long").alias("started"))
    began = timed(runs, "ts_inizio").select(
        F.col("semaforo_id").alias("id"), "at", nothing("string").alias("tabella"), nothing("string").alias("idFile"),
        nothing("long").alias("asked"), F.unix_micros("at").alias("started"))
    overdue = asked.unionByName(began).groupBy("id").applyInPandasWithState(
        _follower(_micros(wait)), STATE, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = overdue.select(*_report(wait)).writeStream.format("parquet").option("path", output)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def _report(wait: dt.timedelta) -> list[Column]:
    time = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return [F.col("id"), F.col("tabella"), F.col("idFile"), time(F.col("asked")).alias("ts_richiesta"),
            time(F.col("asked") + _micros(wait)).alias("deadline")]


def overdue_requests(spark: SparkSession, output: str, checkpoint: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """The requests reported so far and those still waiting past their deadline, each once.

    The time is that of the latest request. To be read while the stream is stopped, as
    after a run that drained its input: who is still waiting comes from the stream's state.
    """
    held = spark.read.format("statestore").load(checkpoint).select("value.groupState.*").where(F.col("asked").isNotNull())
    latest = held.agg(F.max("asked")).first()[0]  # its own deadline is ahead of the watermark, so it is always held
    deadline = F.col("asked") + _micros(wait)
    waiting = held.where((deadline <= F.lit(latest)) & (F.col("started").isNull() | (F.col("started") > deadline)))
    waiting = waiting.select(*_report(wait))
    if not path_exists(spark, output):
        return waiting
    return spark.read.schema(REPORT_SCHEMA).parquet(output).unionByName(waiting)
