"""Streams over the staging table: decoded measure corrections, per-file
record counts and alerts for malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerfix.operators.layouts import file_layouts
from ledgerfix.operators.measures import check_and_type_records
from ledgerfix.operators.validate import malformed_reason_by_layout
from ledgerfix.sources.workspace import path_exists
from ledgerfix.specs import MEASURE_ROW_COLUMNS
from ledgerfix.streaming.sinks import batch_ids, read_batches, read_current, read_latest_batch, schema_of, write_batch

# Bytes of the landed files that one batch of a stream reads.
BATCH_BYTES = 256 * 1024 * 1024
STAGING_SCHEMA = "idFile string, RecInput string, DatiOut string"
CORRECTION_SCHEMA = schema_of(
    "BANCA int, COD_UO string, NUM_PARTITA string, PERIODO_RIF int, PTF_SPECCHIO string, PROVN string, "
    "COD_PRODOTTO string, TIPO_OPERAZIONE string, CANALE string, PRODOTTO_COMM string, PORTAFOGLIO string, "
    "DESK_RENDICONTATIVO string, CODICE string, VALORE decimal(24,6), PERIODO_COMP int, "
    "COD_ID_UTENTE_RETT string, COD_ID_FILE_RETT string, ID_PROCESSO string"
)
CHECKED_SCHEMA = schema_of("COD_ID_FILE_RETT string, malformed boolean")
FAILED_SCHEMA = schema_of("idFile string")
COUNTS_SCHEMA = schema_of("idFile string, records bigint, null_records bigint, with_payload bigint")
ALERT_SCHEMA = schema_of(
    "idFile string, RecInput string, DatiOut string, layout string, reason string"
)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream of the files landing in it.

    `path` is the table's folder, or a single-file table, which is then
    watched by name inside its parent folder. A batch takes files of BATCH_BYTES
    in all, since every batch has a fixed cost however little it reads, or
    `files_per_batch` files if given.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*most)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_staging_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The staging table as a stream of Parquet files landing under `path`."""
    return read_table_stream(spark, path, STAGING_SCHEMA, files_per_batch)


def measure_file_processes(requests: DataFrame) -> DataFrame:
    """(idFile, ID_PROCESSO): the process of the largest-id READVC request per file."""
    return (
        requests.where(F.col("tabella") == "READVC")
        .groupBy("idFile")
        .agg(F.max_by("processId", "id").alias("ID_PROCESSO"))
    )


def stream_measure_corrections(
    records: DataFrame, requests: DataFrame, output: str, checkpoint: str,
    trigger: dict | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Decodes measure records of requested files as they land.

    Each batch decodes its records once and writes their typed rows, the malformed
    ones marked, then the ids of the files that hold a marked row, both keyed by batch
    id. These rows are held back: a later record may still fail their file.
    `publish_measure_corrections` delivers them once the files are complete.
    """
    processes, _ = broadcast_if_bounded(measure_file_processes(requests), max_rows)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        typed = check_and_type_records(batch.join(processes, "idFile", "inner"), keep=("idFile", "ID_PROCESSO"))
        out = typed.select(
            *MEASURE_ROW_COLUMNS, "PERIODO_COMP",
            F.lit(None).cast("string").alias("COD_ID_UTENTE_RETT"),
            F.col("idFile").alias("COD_ID_FILE_RETT"), "ID_PROCESSO", "malformed",
        )
        write_batch(out, f"{output}/rows", batch_id)
        written = read_latest_batch(batch.sparkSession, f"{output}/rows", CHECKED_SCHEMA, before=batch_id + 1)
        failed = written.where("malformed").select(F.col("COD_ID_FILE_RETT").alias("idFile")).distinct()
        write_batch(failed, f"{output}/failed", batch_id)

    return _start(records.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def publish_measure_corrections(spark: SparkSession, output: str) -> None:
    """Delivers the rows held back so far, but none of files with a malformed record.

    To be called when all records of the files that have landed were processed, as
    after a run that drained its input. Each held batch is delivered once.
    """
    rows_of, failed_of, delivered = (batch_ids(spark, f"{output}/{part}") for part in ("rows", "failed", "published"))
    landed = sorted(set(rows_of) & set(failed_of))  # a batch that stopped between the two is still to be replayed
    last = delivered[-1] if delivered else -1
    if not landed or landed[-1] <= last:
        return
    rows = read_batches(spark, f"{output}/rows", CORRECTION_SCHEMA, after=last, before=landed[-1] + 1)
    failed = read_batches(spark, f"{output}/failed", FAILED_SCHEMA).select(F.col("idFile").alias("COD_ID_FILE_RETT"))
    kept = rows.join(failed.distinct(), "COD_ID_FILE_RETT", "left_anti")
    write_batch(kept.select(*CORRECTION_SCHEMA.fieldNames()), f"{output}/published", landed[-1])


def delivered_measure_corrections(spark: SparkSession, output: str) -> DataFrame:
    """The rows published so far."""
    return read_batches(spark, f"{output}/published", CORRECTION_SCHEMA).drop("batch")


def stream_file_record_counts(
    records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running per-file counts; each batch writes the counts that it changed."""
    counts = records.groupBy("idFile").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("RecInput").isNull()).alias("null_records"),
        F.count("DatiOut").alias("with_payload"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)


def current_file_record_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, COUNTS_SCHEMA, ["idFile"])


def stream_malformed_alerts(
    records: DataFrame, requests: DataFrame, output: str, checkpoint: str,
    trigger: dict | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """One alert per malformed record and layout, through the exactly-once file sink."""
    layouts, _ = broadcast_if_bounded(file_layouts(requests), max_rows)
    alerts = (
        records.join(layouts, "idFile", "inner")
        .select("idFile", "RecInput", "DatiOut", "layout",
                malformed_reason_by_layout(F.col("layout")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return _start(alerts.writeStream.format("parquet").option("path", output), checkpoint, trigger)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    if not path_exists(spark, output):  # no alert written yet
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(output).select(*ALERT_SCHEMA.fieldNames())
