"""The monthly load registry and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.specs import STATUS_OK

REGISTRY_KEY = ["provenienza", "tipo_caricamento", "banca", "tabella"]


def loads_as_registry_rows(requests: DataFrame) -> DataFrame:
    """Request rows in the registry's shape: key columns and the request id."""
    return requests.select(
        "provenienza",
        F.col("tipoCaricamento").alias("tipo_caricamento"),
        F.col("abi").alias("banca"),
        "tabella",
        F.col("id").alias("semaforo_id"),
    )


def successful_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct requests with at least one run whose status is exactly OK."""
    ok_ids = runs.where(F.col("status") == STATUS_OK).select(F.col("semaforo_id").alias("id")).distinct()
    return requests.dropDuplicates(["id"]).join(ok_ids, "id", "left_semi")


def upsert_load_registry(registry: DataFrame, loads: DataFrame) -> DataFrame:
    """Merges loads (registry-shaped) into the registry: highest trigger id per key.

    Keys stored twice collapse to one row and replaying the same loads
    changes nothing. The aggregation is partial, so each key's rows are
    reduced before the shuffle.
    """
    merged = registry.select(*REGISTRY_KEY, "semaforo_id").unionByName(
        loads.select(*REGISTRY_KEY, "semaforo_id")
    )
    return merged.groupBy(*REGISTRY_KEY).agg(F.max("semaforo_id").alias("semaforo_id"))


def run_durations(runs: DataFrame) -> DataFrame:
    """Runs, finished runs and their total and longest duration per table and status."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("ts_inizio"), F.col("ts_fine")) / F.lit(1_000_000.0)
    return runs.groupBy("tabella", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("ts_fine").alias("finished"),
        F.sum(seconds).cast("double").alias("total_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def file_reload_history(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Every load request of a file and table, in order, with its latest run.

    One row per distinct request: its position among the requests of the
    same (idFile, tabella), the next request that reloads the file (null for
    the last), the latest run's id and status (null when it never ran) and
    whether the request is the one whose rows the target keeps: the last
    request with an OK run. A file's requests form a small group, so the
    window over them stays small however many files there are.
    """
    from pyspark.sql import Window

    latest = runs.groupBy("semaforo_id").agg(
        F.max_by(F.struct("run_id", "status"), "run_id").alias("__last")
    ).select(F.col("semaforo_id").alias("id"), F.col("__last.run_id").alias("last_run_id"),
             F.col("__last.status").alias("last_status"))
    reqs = requests.dropDuplicates(["id"]).select("id", "idFile", "tabella", "processId", "ts_richiesta")
    joined = reqs.join(latest, "id", "left")
    by_file = Window.partitionBy("idFile", "tabella").orderBy("id")
    whole = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ok_id = F.when(F.col("last_status") == STATUS_OK, F.col("id"))
    return joined.select(
        "idFile", "tabella", "id", "processId", "ts_richiesta",
        F.row_number().over(by_file).cast("int").alias("load_number"),
        F.lead("id").over(by_file).alias("reloaded_by"),
        "last_run_id", "last_status",
        (F.col("id") == F.max(ok_id).over(whole)).alias("kept_in_target"),
    ).withColumn("kept_in_target", F.coalesce(F.col("kept_in_target"), F.lit(False)))


def late_requests(requests: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Requests made more than `lateness_hours` before the latest request time
    of any request with a smaller id: the rows a stream with that watermark
    lateness may drop. One row per late request id."""
    from ledgerfix.operators.numbering import running_max_before

    reqs = requests.dropDuplicates(["id"]).select("id", "tabella", "idFile", "ts_richiesta")
    with_before = running_max_before(reqs, "id", "ts_richiesta", "latest_before")
    hours = F.timestamp_diff("SECOND", F.col("ts_richiesta"), F.col("latest_before")) / F.lit(3600.0)
    return with_before.select("*", hours.cast("double").alias("hours_behind")).where(
        F.col("hours_behind") > F.lit(float(lateness_hours))
    )
