"""Every job run over one folder of input tables.

Each function takes a SparkSession and the folder holding the tables (one
`<name>.parquet` per table) and returns a DataFrame. Parameters the jobs need
come from the data itself, so a run is reproducible:

* jobs that correct one file run the most recent load request of their
  table (largest request id), with that request's file, process id and date;
* reports over all files take each file's date from its requests;
* a single "run date" for reports that need one is the date of the most
  recent request in the folder.

The reference SQL of a job, where its result can be stated in SQL, sits in
`sql/<job>.sql` next to this module.
"""

from __future__ import annotations

import datetime as dt
import uuid
from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerfix import specs
from ledgerfix.functions.periods import previous_month, previous_month_col
from ledgerfix.operators import (
    anomalies, apply, counts, differences, links, rating, recovery, registry, reports, sampling, shifts, sketches, suggestions,
)
from ledgerfix.operators.measures import checked_measure_rows, valid_measure_rows
from ledgerfix.operators import decode as dec
from ledgerfix.operators.accrual import derive_accrual_period as _derive_accrual
from ledgerfix.operators.layouts import records_of_layout
from ledgerfix.operators.lineage import stamp_lineage as _stamp
from ledgerfix.operators.numbering import number_rows as _number
from ledgerfix.operators import select as sel
from ledgerfix.operators.select import select_by_keys
from ledgerfix.operators.select import select_corrected_measures as _select_measures
from ledgerfix.operators.validate import find_malformed_records as _find_malformed
from ledgerfix.operators.validate import malformed_reason
from ledgerfix.plans import jobs, merge, requests
from ledgerfix.sources import jdbc
from ledgerfix.streaming import overdue
from ledgerfix.streaming import requests as st_requests
from ledgerfix.streaming import staging as st_staging
from ledgerfix.sources.targets import read_file_partition, read_target
from ledgerfix.sources.config import apply_extra_filter as _extra_filter
from ledgerfix.sources.config import load_entity_configs
from ledgerfix.sources.snapshot import snapshot
from ledgerfix.sources.tables import Tables
from ledgerfix.sources.tables import scan_correction_file as _scan
from ledgerfix.sources.workspace import work_folder
from ledgerfix.specs import (
    ACCOUNT, ACCOUNTS, CUSTOMER, ENTITIES, KEY_LAYOUTS, MEASURE,
    LINEAGE_COLUMNS, MEASURE_ROW_COLUMNS, STATUS_OK,
)


def reference_sql(name: str) -> str | None:
    """The reference SQL of job `name`, or None when it has none."""
    path = resources.files("ledgerfix.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def latest_request(tables: Tables, tabella: str) -> Row:
    """The most recent load request (largest id) for a table code."""
    row = (
        tables.semaforo.where(F.col("tabella") == tabella)
        .orderBy(F.col("id").desc())
        .select("id", "idFile", "processId", F.to_date("ts_richiesta").alias("as_of"))
        .first()
    )
    if row is None:
        raise ValueError(f"no load request for {tabella}")
    return row


def run_date(tables: Tables) -> dt.date:
    """The date of the most recent request: the run date of folder-wide reports."""
    return tables.semaforo.agg(F.to_date(F.max("ts_richiesta"))).first()[0]


def _run_for(tables: Tables, tabella: str) -> jobs.CorrectionRun:
    req = latest_request(tables, tabella)
    return jobs.CorrectionRun(req["idFile"], req["processId"], req["as_of"])


def _predicate(tables: Tables, code: str) -> str | None:
    cfg = load_entity_configs(tables.config_tables).get(code)
    return cfg.additional_where if cfg else None


# --- scans and decoders ---------------------------------------------------

def scan_correction_file(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of the file of the most recent request."""
    t = Tables(spark, root)
    return _scan(t.reaex6, latest_request_any(t)["idFile"])


def latest_request_any(tables: Tables) -> Row:
    """The most recent load request of any table."""
    return tables.semaforo.orderBy(F.col("id").desc()).select("id", "idFile").first()


def decode_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bank, customer number and month of every record of every customer-layout file."""
    t = Tables(spark, root)
    return dec.decode_customer_keys(records_of_layout(t.reaex6, t.semaforo, CUSTOMER))


def decode_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bank, branch, account number and month of every record of every account-layout file."""
    t = Tables(spark, root)
    return dec.decode_account_keys(records_of_layout(t.reaex6, t.semaforo, ACCOUNT))


def decode_measure_keys(spark: SparkSession, root: str) -> DataFrame:
    """Integer bank, branch and account number of every record of every measure file."""
    t = Tables(spark, root)
    return dec.decode_measure_keys(records_of_layout(t.reaex6, t.semaforo, MEASURE))


def extract_measure_payload(spark: SparkSession, root: str) -> DataFrame:
    """The eleven payload texts of every record of every measure file."""
    t = Tables(spark, root)
    return dec.extract_measure_payload(records_of_layout(t.reaex6, t.semaforo, MEASURE))


def find_malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that would fail its file, once per layout the file is requested with."""
    t = Tables(spark, root)
    return _find_malformed(t.reaex6, t.semaforo)


# --- correction jobs on the most recent request of each table -------------

def _written(t: Tables, result: jobs.JobResult, run: jobs.CorrectionRun, code: str) -> DataFrame:
    """Writes an OK result over its file's partition of a fresh target and
    returns what the target now holds for the file; other statuses write
    nothing and return no rows."""
    if not result.ok:
        return result.rows
    spark, target = t.spark, _targets(t)[code]
    jobs.write_result(result, target, run.file_id)
    return read_file_partition(spark, target, run.file_id, result.rows.schema)


def correct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Corrected customers of the most recent REAGDG request."""
    t = Tables(spark, root)
    run = _run_for(t, "REAGDG")
    return _written(t, jobs.correct_customers(t.reaex6, t.reagdg, run, _predicate(t, "REAGDG")), run, "REAGDG")


def correct_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of the customers corrected by the most recent REAATN request."""
    t = Tables(spark, root)
    run = _run_for(t, "REAATN")
    result = jobs.correct_customer_attributes(t.reaex6, t.reagdg, t.reaatn, run, _predicate(t, "REAATN"))
    return _written(t, result, run, "REAATN")


def correct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Corrected accounts of the most recent READDR request, under the configured predicate."""
    t = Tables(spark, root)
    run = _run_for(t, "READDR")
    return _written(t, jobs.correct_accounts(t.reaex6, t.readdr, run, _predicate(t, "READDR")), run, "READDR")


def correct_account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of the accounts corrected by the most recent REAATR request."""
    t = Tables(spark, root)
    run = _run_for(t, "REAATR")
    result = jobs.correct_account_attributes(t.reaex6, t.readdr, t.reaatr, run, _predicate(t, "REAATR"))
    return _written(t, result, run, "REAATR")


def correct_measures(spark: SparkSession, root: str) -> DataFrame:
    """Typed, lineage-stamped measure corrections of the most recent READVC request."""
    t = Tables(spark, root)
    run = _run_for(t, "READVC")
    return _written(t, jobs.correct_measures(t.reaex6, run), run, "READVC")


def correct_measure_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source measure rows of the most recent READVC request, accruing to the month before it."""
    t = Tables(spark, root)
    run = _run_for(t, "READVC")
    return _written(t, jobs.correct_measure_source_rows(t.reaex6, t.readvc, run), run, "READVC")


# --- steps of the jobs, over all files -------------------------------------

def type_measure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every well-formed record of every measure file."""
    t = Tables(spark, root)
    return typed_measure_rows(t)


def typed_measure_rows(t: Tables) -> DataFrame:
    """Typed rows of every well-formed record of every measure file."""
    recs = records_of_layout(t.reaex6, t.semaforo, MEASURE)
    return dec.type_measure_records(recs.where(malformed_reason(MEASURE).isNull()))


def filter_reference_period(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys of the month before the run date."""
    t = Tables(spark, root)
    keys = dec.decode_customer_keys(records_of_layout(t.reaex6, t.semaforo, CUSTOMER))
    return sel.filter_reference_period(keys, run_date(t))


def derive_accrual_period(spark: SparkSession, root: str) -> DataFrame:
    """Typed measure rows of every measure file with their accrual month."""
    t = Tables(spark, root)
    return _derive_accrual(typed_measure_rows(t))


def stamp_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Accrual rows of the most recent READVC request's file, with its lineage."""
    t = Tables(spark, root)
    run = _run_for(t, "READVC")
    rows = _derive_accrual(typed_measure_rows(t)).where(F.col("idFile") == F.lit(run.file_id))
    return _stamp(rows.drop("idFile"), run.file_id, run.process_id)


def select_corrected_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows named for last month by the most recent REAGDG request's file."""
    t = Tables(spark, root)
    run = _run_for(t, "REAGDG")
    keys = dec.decode_customer_keys(_scan(t.reaex6, run.file_id))
    return sel.select_corrected_customers(t.reagdg, keys, month=run.reference_month)


def select_corrected_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows named for last month by the most recent READDR request's file."""
    t = Tables(spark, root)
    run = _run_for(t, "READDR")
    keys = dec.decode_account_keys(_scan(t.reaex6, run.file_id))
    return sel.select_corrected_accounts(t.readdr, keys, month=run.reference_month)


def look_up_account(spark: SparkSession, root: str) -> DataFrame:
    """All rows stored under the smallest account key that the most recent READDR request's file corrects."""
    key = specs.ACCOUNTS.key
    first = select_corrected_accounts(spark, root).select(*key).orderBy(*key).first()
    return sel.lookup_by_key(Tables(spark, root).readdr, first.asDict() if first else dict.fromkeys(key))


def _selected_parents(t: Tables, code: str) -> tuple[DataFrame, jobs.CorrectionRun]:
    entity = ENTITIES[code]
    parent = ENTITIES[entity.parent]
    run = _run_for(t, code)
    keys = dec.decode_keys(_scan(t.reaex6, run.file_id), KEY_LAYOUTS[parent.layout], keep=())
    return select_by_keys(t.read(parent.source), keys, list(parent.key), month=run.reference_month), run


def join_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of the customers selected by the most recent REAATN request's file."""
    t = Tables(spark, root)
    parents, _ = _selected_parents(t, "REAATN")
    return sel.join_customer_attributes(t.reaatn, parents)


def join_account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of the accounts selected by the most recent REAATR request's file."""
    t = Tables(spark, root)
    parents, _ = _selected_parents(t, "REAATR")
    return sel.join_account_attributes(t.reaatr, parents)


def select_corrected_measures(spark: SparkSession, root: str) -> DataFrame:
    """Source rows matching a well-formed correction of the most recent READVC file."""
    t = Tables(spark, root)
    run = _run_for(t, "READVC")
    corrections = typed_measure_rows(t).where(F.col("idFile") == F.lit(run.file_id))
    return _select_measures(t.readvc, corrections)


def apply_extra_filter(spark: SparkSession, root: str) -> DataFrame:
    """Account rows that satisfy the accounts entity's configured predicate."""
    t = Tables(spark, root)
    return _extra_filter(t.readdr, _predicate(t, "READDR"))


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every account snapshot row numbered in the accounts' output order."""
    t = Tables(spark, root)
    return _number(t.readdr, ACCOUNTS.order)


def read_source_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest month of the account source, with the configured predicate."""
    t = Tables(spark, root)
    month = t.readdr.agg(F.max("PERIODO_RIF")).first()[0]
    return snapshot(t.readdr, month, _predicate(t, "READDR"))


# --- counts and bookkeeping ------------------------------------------------

def _predicates(t: Tables) -> dict:
    return {code: cfg.predicate() for code, cfg in load_entity_configs(t.config_tables).items()}


def count_correction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Last-month records per keys file, as of the most recent request's date."""
    t = Tables(spark, root)
    return counts.count_correction_keys(t.reaex6, t.semaforo, previous_month(run_date(t)))


def count_matching_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source rows each customer, account or measure file selects."""
    t = Tables(spark, root)
    return counts.count_matching_rows(
        t.reaex6, t.semaforo, t.reagdg, t.readdr, t.readvc, previous_month(run_date(t)), _predicates(t)
    )


def count_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows each customer or account attribute file selects."""
    t = Tables(spark, root)
    return counts.count_attribute_rows(
        t.reaex6, t.semaforo, t.reagdg, t.reaatn, t.readdr, t.reaatr,
        previous_month(run_date(t)), _predicates(t),
    )


def summarize_file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Record counts and load status of every request, without loading."""
    t = Tables(spark, root)
    return counts.summarize_file_outcomes(t.reaex6, t.semaforo)


def upsert_load_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry merged with every request that has an OK run, written and read back."""
    t = Tables(spark, root)
    loads = registry.loads_as_registry_rows(registry.successful_requests(t.semaforo, t.subprocess_log))
    merged = registry.upsert_load_registry(t.registro_mensile, loads)
    path = work_folder(spark, "registry")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Runs, finished runs and durations per table and status."""
    t = Tables(spark, root)
    return registry.run_durations(t.subprocess_log)


# --- reports ----------------------------------------------------------------

def correction_key_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stale, repeated, unknown and matched keys per customer or account file."""
    t = Tables(spark, root)
    return reports.correction_key_reconciliation(t.reaex6, t.semaforo, t.reagdg, t.readdr)


def unmatched_correction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Last-month customer keys that match no customer row."""
    t = Tables(spark, root)
    return reports.unmatched_correction_keys(t.reaex6, t.semaforo, t.reagdg)


def stale_correction_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of months other than the corrected one, per keys file and month."""
    t = Tables(spark, root)
    return reports.stale_correction_records(t.reaex6, t.semaforo)


def repeated_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys listed more than once in the same file."""
    t = Tables(spark, root)
    return reports.repeated_customer_keys(t.reaex6, t.semaforo)


def measure_correction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid measure corrections totalled by bank, accrual month and code."""
    t = Tables(spark, root)
    return reports.measure_correction_totals(checked_measure_rows(t.reaex6, t.semaforo))


def backdated_measure_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How far back valid measure corrections accrue."""
    t = Tables(spark, root)
    return reports.backdated_measure_corrections(checked_measure_rows(t.reaex6, t.semaforo))


def orphan_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Customer attributes whose customer exists in no month."""
    t = Tables(spark, root)
    return reports.orphan_customer_attributes(t.reaatn, t.reagdg)


def orphan_account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Account attributes whose account exists in no month."""
    t = Tables(spark, root)
    return reports.orphan_account_attributes(t.reaatr, t.readdr)


def unknown_measure_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Valid measure corrections aimed at accounts missing from their month."""
    t = Tables(spark, root)
    return reports.unknown_measure_accounts(valid_measure_rows(t.reaex6, t.semaforo), t.readdr)


def ok_customer_loads(t: Tables) -> DataFrame:
    """(id, idFile, ref) of REAGDG requests whose load status is OK."""
    outcomes = counts.summarize_file_outcomes(t.reaex6, t.semaforo)
    ok = outcomes.where((F.col("tabella") == "REAGDG") & (F.col("status") == STATUS_OK)).select("id")
    reqs = counts.distinct_requests(t.semaforo).select(
        "id", "idFile", previous_month_col(F.to_date("ts_richiesta")).alias("ref")
    )
    return reqs.join(ok, "id", "left_semi")


def customer_correction_history(spark: SparkSession, root: str) -> DataFrame:
    """Per corrected customer: loads, first and last month, last file."""
    t = Tables(spark, root)
    return reports.customer_correction_history(
        t.reaex6, ok_customer_loads(t), t.reagdg, _predicates(t).get("REAGDG")
    )


def correction_volume_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """Records and files per layout and bank, to expose skew before loading."""
    t = Tables(spark, root)
    return reports.correction_volume_by_bank(t.reaex6, t.semaforo)


# --- requests -----------------------------------------------------------------

def _inputs(t: Tables) -> requests.Inputs:
    configs = load_entity_configs(t.config_tables)
    return requests.Inputs(
        t.reaex6, t.semaforo, t.reagdg, t.reaatn, t.readdr, t.reaatr, t.readvc,
        {code: cfg.additional_where for code, cfg in configs.items()},
    )


def folder_now(t: Tables) -> dt.datetime:
    """The latest moment recorded in the folder: the "now" of replayed runs."""
    a = t.semaforo.agg(F.max("ts_richiesta")).first()[0]
    b = t.subprocess_log.agg(F.max("ts_inizio"), F.max("ts_fine")).first()
    return max(x for x in (a, b[0], b[1]) if x is not None)


def _targets(t: Tables) -> dict[str, str]:
    """A fresh target for every entity, under the name that it is configured with."""
    base, configs = work_folder(t.spark, "targets"), load_entity_configs(t.config_tables)
    names = {code: configs[code].target if code in configs else None for code in ENTITIES}
    return {code: f"{base}/{name or code.lower()}" for code, name in names.items()}


def run_correction_request(spark: SparkSession, root: str) -> DataFrame:
    """Runs the most recent request, writing its target, run log and registry."""
    t = Tables(spark, root)
    req = latest_request_any(t)
    as_of = t.semaforo.where(F.col("id") == req["id"]).select(F.to_date("ts_richiesta")).first()[0]
    logs = work_folder(spark, "runlog")
    return requests.run_correction_request(
        spark, _inputs(t), t.subprocess_log, t.registro_mensile, int(req["id"]), as_of,
        folder_now(t), _targets(t), logs, work_folder(spark, "registry"),
    )


def process_request_queue(spark: SparkSession, root: str) -> DataFrame:
    """Runs every request of the folder, writing all targets and the registry."""
    t = Tables(spark, root)
    out = requests.process_request_queue(
        _inputs(t), t.registro_mensile, _targets(t), work_folder(spark, "registry")
    )
    path = work_folder(spark, "outcomes")
    out.write.parquet(path)
    return spark.read.parquet(path)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Requests to run again as of the latest moment recorded in the folder,
    after running them again into fresh targets, run log and registry."""
    t = Tables(spark, root)
    todo, outcomes = requests.rerun_after_stop(
        spark, _inputs(t), t.subprocess_log, t.registro_mensile, folder_now(t), _targets(t),
        work_folder(spark, "runlog"), work_folder(spark, "registry"),
    )
    outcomes.count()
    return todo


def write_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Loads every measure request into a fresh measures target and reads it back."""
    t = Tables(spark, root)
    target = work_folder(spark, "measures-target")
    requests.load_measure_files(t.reaex6, t.semaforo, target)
    return read_target(spark, target, measure_target_schema())


def measure_target_schema():
    """Schema of the measures target: the typed row, accrual month and lineage."""
    from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

    fields = []
    for c in MEASURE_ROW_COLUMNS + ["PERIODO_COMP"] + LINEAGE_COLUMNS:
        if c in ("BANCA", "PERIODO_RIF", "PERIODO_COMP"):
            fields.append(StructField(c, IntegerType()))
        elif c == "VALORE":
            fields.append(StructField(c, DecimalType(24, 6)))
        else:
            fields.append(StructField(c, StringType()))
    return StructType(fields)


def append_measure_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Appends every passing measure load to an in-process Derby table and reads it back.

    The embedded in-memory database is visible only to this Spark process;
    on a cluster the same code takes the URL of a shared database.
    """
    t = Tables(spark, root)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = requests.measure_loads(t.reaex6, t.semaforo)
    jdbc.append_measures_jdbc(rows, url, "MEASURE_CORRECTIONS", batch_size=500, properties=props)
    parts = load_entity_configs(t.config_tables)["READVC"].num_partitions
    back = jdbc.read_table_jdbc(spark, url, "MEASURE_CORRECTIONS", "BANCA", parts, props)
    schema = {f.name: f.dataType for f in measure_target_schema().fields}
    return back.select(*[F.col(c).cast(schema[c]).alias(c) for c in jdbc.MEASURE_TABLE_COLUMNS])


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs of this module that have reference SQL."""
    folder_sql = resources.files("ledgerfix.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder_sql.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if callable(globals().get(n))]


# --- customer links -------------------------------------------------------------

def latest_customer_month(t: Tables) -> int:
    """The latest month of the customer source."""
    return t.reagdg.agg(F.max("PERIODO_RIF")).first()[0]


def resolve_prevailing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Chains of prevailing-customer links of the latest customer month."""
    t = Tables(spark, root)
    return links.resolve_prevailing_customers(t.reagdg, latest_customer_month(t))


def customer_link_groups(spark: SparkSession, root: str) -> DataFrame:
    """Linked customer groups of the latest customer month."""
    t = Tables(spark, root)
    return links.customer_link_groups(t.reagdg, latest_customer_month(t))


# --- summaries, samples and models ------------------------------------------

def approx_distinct_keys_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per keys file."""
    t = Tables(spark, root)
    return sketches.approx_distinct_keys_per_file(t.reaex6, t.semaforo)


def approx_correction_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts and estimated quantiles of valid correction amounts per bank."""
    t = Tables(spark, root)
    return sketches.approx_correction_value_quantiles(valid_measure_rows(t.reaex6, t.semaforo))


def approx_heavy_files(spark: SparkSession, root: str) -> DataFrame:
    """Files holding at least 1% of all staged records."""
    t = Tables(spark, root)
    return sketches.approx_heavy_files(t.reaex6)


def approx_distinct_corrected_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts corrected per bank and month."""
    t = Tables(spark, root)
    return sketches.approx_distinct_corrected_accounts(valid_measure_rows(t.reaex6, t.semaforo))


REVIEW_SEED = 20250101


def sample_records_for_review(spark: SparkSession, root: str) -> DataFrame:
    """One percent of every file's records, drawn with a fixed seed."""
    t = Tables(spark, root)
    return sampling.sample_records_for_review(t.reaex6, REVIEW_SEED)


def impute_rating_class(spark: SparkSession, root: str) -> DataFrame:
    """Rating class predicted from PD_MEDIA for every customer row that has one."""
    t = Tables(spark, root)
    return rating.impute_rating_class(t.reagdg)


def score_measure_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every valid measure correction scored against its account's history."""
    t = Tables(spark, root)
    return anomalies.score_measure_anomalies(valid_measure_rows(t.reaex6, t.semaforo), t.readvc)


def measure_corrections_by_request(t: Tables) -> DataFrame:
    """Valid measure rows of every file, tagged with the file's latest READVC request id."""
    latest = (
        t.semaforo.where(F.col("tabella") == "READVC")
        .groupBy("idFile").agg(F.max("id").alias("request_id"))
    )
    return valid_measure_rows(t.reaex6, t.semaforo).join(latest, "idFile")


def apply_measure_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Source measure rows with the slots their corrections replace."""
    t = Tables(spark, root)
    return apply.apply_measure_corrections(measure_corrections_by_request(t), t.readvc)


def merge_into_monthly_masters(spark: SparkSession, root: str) -> DataFrame:
    """Merges every OK load into fresh copies of the four master snapshots."""
    t = Tables(spark, root)
    base = work_folder(spark, "merged")
    targets = {code: f"{base}/{code.lower()}" for code in ("REAGDG", "READDR", "REAATN", "REAATR")}
    return merge.merge_into_monthly_masters(_inputs(t), targets)


# --- streams -------------------------------------------------------------------

def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_folder(spark, purpose)
    return f"{base}/output", f"{base}/checkpoint"


def _table_stream(spark: SparkSession, t: Tables, name: str, schema) -> DataFrame:
    return st_staging.read_table_stream(spark, t.path(name), schema)


def stream_measure_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Streams the staging table through the measure decoder until it is drained."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-measures")
    q = st_staging.stream_measure_corrections(
        st_staging.read_staging_stream(spark, t.path("reaex6")), t.semaforo, out, chk)
    q.awaitTermination()
    st_staging.publish_measure_corrections(spark, out)
    return st_staging.delivered_measure_corrections(spark, out)


def stream_file_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-file record counts kept by a stream over the staging table."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-counts")
    q = st_staging.stream_file_record_counts(st_staging.read_staging_stream(spark, t.path("reaex6")), out, chk)
    q.awaitTermination()
    return st_staging.current_file_record_counts(spark, out)


def stream_malformed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised by a stream over the staging table for malformed records."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-alerts")
    q = st_staging.stream_malformed_alerts(
        st_staging.read_staging_stream(spark, t.path("reaex6")), t.semaforo, out, chk)
    q.awaitTermination()
    return st_staging.read_alerts(spark, out)


def stream_registry_updates(spark: SparkSession, root: str) -> DataFrame:
    """The load registry kept current by a stream of finished runs."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-registry")
    runs = _table_stream(spark, t, "subprocess_log", t.subprocess_log.schema)
    q = st_requests.stream_registry_updates(runs, t.semaforo, t.registro_mensile, out, chk)
    q.awaitTermination()
    return st_requests.current_registry(spark, out, t.registro_mensile)


def stream_requests_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests per table and hour, counted by a stream with a two-day watermark."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-hourly")
    reqs = _table_stream(spark, t, "semaforo", t.semaforo.schema)
    q = st_requests.stream_requests_per_hour(reqs, out, chk)
    q.awaitTermination()
    return st_requests.current_requests_per_hour(spark, out)


def repeated_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys stored more than once in a month of the customer source."""
    t = Tables(spark, root)
    return reports.repeated_customer_rows(t.reagdg)


def registry_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Load registry keys stored more than once."""
    t = Tables(spark, root)
    return reports.registry_duplicate_keys(t.registro_mensile)


def file_reload_history(spark: SparkSession, root: str) -> DataFrame:
    """Every load request of each file and table in order, with its latest run."""
    t = Tables(spark, root)
    return registry.file_reload_history(t.semaforo, t.subprocess_log)


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests made more than two days behind an earlier-numbered request."""
    t = Tables(spark, root)
    return registry.late_requests(t.semaforo)


def conflicting_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Customer attribute codes stored with more than one value for one customer."""
    t = Tables(spark, root)
    return reports.conflicting_customer_attributes(t.reaatn)


def accounts_without_owner(spark: SparkSession, root: str) -> DataFrame:
    """Account rows whose owner has no customer row in the same bank and month."""
    t = Tables(spark, root)
    return reports.accounts_without_owner(t.readdr, t.reagdg)


def measure_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Measure rows with a null slot before their last filled slot."""
    t = Tables(spark, root)
    return reports.measure_history_gaps(t.readvc)


def build_recovery_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes new correction files for the keys that loads dropped, in a landing folder of their own."""
    t, landing = Tables(spark, root), work_folder(spark, "recovery-files")
    recovery.build_recovery_files(t.reaex6, t.semaforo).write.mode("errorifexists").parquet(landing)
    return spark.read.parquet(landing)


def measure_correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much applying the measure corrections changes the source totals."""
    t = Tables(spark, root)
    return apply.measure_correction_impact(measure_corrections_by_request(t), t.readvc)


def conflicting_measure_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Measure values that valid corrections give different amounts for."""
    return apply.conflicting_measure_corrections(measure_corrections_by_request(Tables(spark, root)))


def assign_accounts_to_prevailing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the latest customer month with the customer who prevails over their owner."""
    t = Tables(spark, root)
    return links.assign_accounts_to_prevailing_customers(t.readdr, t.reagdg, latest_customer_month(t))


def build_measure_correction_history(spark: SparkSession, root: str) -> DataFrame:
    """The amount of every corrected measure value from one load request to the next."""
    t = Tables(spark, root)
    return apply.build_measure_correction_history(valid_measure_rows(t.reaex6, t.semaforo), t.semaforo)


def find_master_differences(spark: SparkSession, root: str) -> DataFrame:
    """Customer and account values in which the downstream masters differ from the source."""
    t = Tables(spark, root)
    return differences.find_master_differences(t.reagdg, t.master_reagdg, t.readdr, t.master_readdr)


def find_measure_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Measure rows whose history jumps to a new level and stays there."""
    return shifts.find_measure_level_shifts(Tables(spark, root).readvc)


def suggest_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """Existing accounts for the keys of account files that match none."""
    t = Tables(spark, root)
    return suggestions.suggest_account_keys(t.reaex6, t.semaforo, t.readdr)


def total_measures_by_customer_group(spark: SparkSession, root: str) -> DataFrame:
    """Measures of the latest customer month, totalled over the accounts of each prevailing customer."""
    t = Tables(spark, root)
    month = latest_customer_month(t)
    return links.total_measures_by_customer_group(apply.stored_month_values(t.readvc, month), t.readdr, t.reagdg, month)


def stream_overdue_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that no run picked up within two hours, found by a stream over requests and runs."""
    t = Tables(spark, root)
    out, chk = _stream_folders(spark, "stream-overdue")
    reqs, runs = (_table_stream(spark, t, name, t.read(name).schema) for name in ("semaforo", "subprocess_log"))
    overdue.stream_overdue_requests(reqs, runs, out, chk).awaitTermination()
    return overdue.overdue_requests(spark, out, chk)
