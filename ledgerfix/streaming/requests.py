"""Streams over load requests and runs: the load registry kept current, and
requests counted per table and hour with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerfix.functions.periods import plain_time
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerfix.operators.registry import REGISTRY_KEY, loads_as_registry_rows, upsert_load_registry
from ledgerfix.specs import STATUS_OK
from ledgerfix.streaming.sinks import read_batches, read_current, read_latest_batch, schema_of, write_batch

REGISTRY_SCHEMA = schema_of(
    "provenienza string, tipo_caricamento string, banca string, tabella string, semaforo_id bigint"
)
HOURLY_SCHEMA = schema_of("tabella string, window_start timestamp_ntz, requests bigint")


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_registry_updates(
    runs: DataFrame, requests: DataFrame, registry: DataFrame, output: str, checkpoint: str,
    trigger: dict | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Raises registry entries to the ids of requests whose runs end OK.

    The stream keeps the largest OK request id per registry key in its state
    (a max, so replays and arrival order change nothing); after each batch
    the merged registry is written, keyed by batch id.
    """
    reqs = loads_as_registry_rows(requests.dropDuplicates(["id"])).withColumnRenamed("semaforo_id", "__id")
    side, _ = broadcast_if_bounded(reqs, max_rows)
    ok = runs.where(F.col("status") == STATUS_OK).select("semaforo_id")
    loads = ok.join(side, ok["semaforo_id"] == side["__id"], "inner").select(*REGISTRY_KEY, "semaforo_id")
    best = loads.groupBy(*REGISTRY_KEY).agg(F.max("semaforo_id").alias("semaforo_id"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_load_registry(registry, batch), output, batch_id)

    return _start(best.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint, trigger)


def current_registry(spark: SparkSession, output: str, registry: DataFrame) -> DataFrame:
    latest = read_latest_batch(spark, output, REGISTRY_SCHEMA)
    if latest is None:
        return upsert_load_registry(registry, registry.limit(0))
    return latest


WINDOW_STATE_SCHEMA = schema_of(
    "tabella string, window_start timestamp_ntz, requests bigint, latest_seen timestamp_ntz"
)
WINDOW_KEY = ["tabella", "window_start"]


def stream_requests_per_hour(
    requests: DataFrame, output: str, checkpoint: str, lateness: str = "2 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct requests per table and hour of request time.

    Rows more than `lateness` behind the latest request time seen are late
    and dropped by the watermark. Every batch writes the window counts that it
    changed to `<output>/windows`, and each window whose end the watermark has
    passed is appended once to `<output>/closed`, the log of final windows.
    """
    # Watermarks need a zoned timestamp; wall-clock times convert both ways
    # through the session time zone.
    hourly = (
        requests.withColumn("__ts", F.col("ts_richiesta").cast("timestamp"))
        .withWatermark("__ts", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy("tabella", F.window("__ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.max("__ts").alias("__latest"))
        .select(
            "tabella", F.col("window.start").cast("timestamp_ntz").alias("window_start"), "requests",
            F.col("__latest").cast("timestamp_ntz").alias("latest_seen"),
        )
    )
    lag = F.expr(f"INTERVAL {lateness}")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*WINDOW_STATE_SCHEMA.fieldNames()), f"{output}/windows", batch_id)
        latest = lambda before: read_batches(spark, f"{output}/windows", WINDOW_STATE_SCHEMA, before=before).agg(
            F.max("latest_seen")).first()[0]
        was, now = latest(batch_id), latest(batch_id + 1)
        # A closed window gets no more rows, so it closes in exactly one batch.
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        closing = F.lit(False) if now is None else end <= plain_time(now) - lag
        if was is not None:
            closing = closing & (end > plain_time(was) - lag)
        windows = read_current(spark, f"{output}/windows", WINDOW_STATE_SCHEMA, WINDOW_KEY, before=batch_id + 1)
        write_batch(windows.where(closing).select(*HOURLY_SCHEMA.fieldNames()), f"{output}/closed", batch_id)

    return _start(hourly.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)


def closed_windows(spark: SparkSession, output: str) -> DataFrame:
    """Windows emitted as final, each once, in the order the watermark closed them."""
    return read_batches(spark, f"{output}/closed", HOURLY_SCHEMA).drop("batch")


def current_requests_per_hour(spark: SparkSession, output: str) -> DataFrame:
    """Every window's count: final for closed windows, running for open ones."""
    windows = read_current(spark, f"{output}/windows", WINDOW_STATE_SCHEMA, WINDOW_KEY)
    return windows.select(*HOURLY_SCHEMA.fieldNames())
