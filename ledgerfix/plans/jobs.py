"""The five correction jobs: one correction file of one entity per run.

Keys jobs (customers, accounts and their attributes) decode the file's keys,
keep those of the month before the run date, select the matching source rows,
apply the entity's configured predicate, number the rows and stamp lineage.
The measures job decodes the values carried by the file itself.

Every job first profiles the whole file in one aggregation: a malformed
record fails the file (KO) before anything is read or written, and a keys
file with no record of the corrected month is a no-data load that skips the
source read and the write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.periods import previous_month
from ledgerfix.functions.text import decode_field
from ledgerfix.operators.accrual import derive_accrual_period
from ledgerfix.operators.decode import decode_keys, type_measure_records
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS
from ledgerfix.operators.lineage import stamp_lineage
from ledgerfix.operators.numbering import number_rows
from ledgerfix.operators.select import (
    join_parent_attributes, project_entity, select_by_keys, select_corrected_measures,
)
from ledgerfix.operators.validate import malformed_reason
from ledgerfix.sources.config import apply_extra_filter
from ledgerfix.sources.tables import scan_correction_file
from ledgerfix.sources.targets import write_file_partition
from ledgerfix.specs import (
    AMOUNT_TYPE, ENTITIES, KEY_LAYOUTS, MEASURE, MEASURE_KEY_COLUMNS, MEASURES, SLOT_COLUMNS,
    STATUS_KO, STATUS_NO_DATA, STATUS_OK, Entity,
)


@dataclass(frozen=True)
class CorrectionRun:
    """Parameters of one run: the file, the process and the run date."""

    file_id: str
    process_id: str
    as_of: dt.date | None = None
    accrual_period: int | None = None

    @property
    def reference_month(self) -> int:
        if self.as_of is None:
            raise ValueError("as_of is required to pick the corrected month")
        return previous_month(self.as_of)

    @property
    def competence(self) -> int:
        return self.accrual_period if self.accrual_period is not None else self.reference_month


@dataclass
class FileProfile:
    records: int
    malformed: int
    eligible: int


@dataclass
class JobResult:
    """Outcome of a job: its status, its rows (empty unless OK) and the file profile."""

    status: str
    rows: DataFrame
    profile: FileProfile

    @property
    def ok(self) -> bool:
        return self.status == STATUS_OK


def profile_file(records: DataFrame, layout: str, reference_month: int | None) -> FileProfile:
    """Counts records, malformed records and records of the corrected month in one pass."""
    month = KEY_LAYOUTS[layout].month_field
    if layout == MEASURE or month is None:
        eligible = F.count(F.lit(1))
    else:
        eligible = F.count_if(decode_field(F.col("RecInput"), month) == F.lit(reference_month))
    row = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(malformed_reason(layout).isNotNull()).alias("malformed"),
        eligible.alias("eligible"),
    ).first()
    return FileProfile(int(row["records"]), int(row["malformed"]), int(row["eligible"] or 0))


def status_of(profile: FileProfile) -> str:
    if profile.malformed > 0:
        return STATUS_KO
    if profile.eligible == 0:
        return STATUS_NO_DATA
    return STATUS_OK


def _nothing(df: DataFrame) -> DataFrame:
    """Same schema, no rows; Catalyst prunes the plan so nothing is scanned."""
    return df.where(F.lit(False))


def _finish(status: str, rows: DataFrame, profile: FileProfile) -> JobResult:
    return JobResult(status, rows if status == STATUS_OK else _nothing(rows), profile)


def correct_master(
    staging: DataFrame,
    source: DataFrame,
    entity: Entity,
    run: CorrectionRun,
    predicate: Column | str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> JobResult:
    """Corrected rows of a monthly master (customers or accounts)."""
    ref = run.reference_month
    records = scan_correction_file(staging, run.file_id)
    profile = profile_file(records, entity.layout, ref)
    status = status_of(profile)
    out = source.select(*entity.columns, F.lit(run.competence).cast("int").alias("num_competenza"))
    if status != STATUS_OK:
        template = out.withColumn("ROW_N", F.lit(0).cast("long"))
        return _finish(status, stamp_lineage(template, run.file_id, run.process_id), profile)
    keys = decode_keys(records, KEY_LAYOUTS[entity.layout], keep=())
    # The eligible record count bounds the key count, so no extra count is needed.
    selected = select_by_keys(source, keys, entity.key, month=ref, max_rows=max_rows,
                              known_rows=profile.eligible)
    selected = apply_extra_filter(selected, predicate)
    out = project_entity(selected, entity.columns, run.competence)
    numbered = number_rows(out, entity.order)
    return _finish(status, stamp_lineage(numbered, run.file_id, run.process_id), profile)


def correct_attributes(
    staging: DataFrame,
    parents_source: DataFrame,
    attributes: DataFrame,
    entity: Entity,
    run: CorrectionRun,
    predicate: Column | str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> JobResult:
    """All attributes of the corrected parents, with the parent's DATA_VA."""
    parent = ENTITIES[entity.parent]
    ref = run.reference_month
    records = scan_correction_file(staging, run.file_id)
    profile = profile_file(records, parent.layout, ref)
    status = status_of(profile)
    cols = list(entity.columns)
    comp = F.lit(run.competence).cast("int").alias("num_competenza")
    if status != STATUS_OK:
        template = attributes.select(
            *cols, comp, F.lit(0).cast("long").alias("ROW_N"), F.lit(None).cast("date").alias("DATA_VA")
        )
        return _finish(status, stamp_lineage(template, run.file_id, run.process_id), profile)
    keys = decode_keys(records, KEY_LAYOUTS[parent.layout], keep=())
    parents = select_by_keys(parents_source, keys, parent.key, month=ref, max_rows=max_rows,
                             known_rows=profile.eligible)
    if isinstance(predicate, str):
        predicate = F.expr(predicate) if predicate.strip() else None
    # Distinct parent keys are at most the file's eligible records.
    joined = join_parent_attributes(attributes, parents, entity.parent_key, predicate,
                                    parent_keys_bound=profile.eligible, max_rows=max_rows)
    out = joined.select(*cols, comp, "DATA_VA")
    numbered = number_rows(out, entity.order).select(*cols, "num_competenza", "ROW_N", "DATA_VA")
    return _finish(status, stamp_lineage(numbered, run.file_id, run.process_id), profile)


def correct_customers(staging, customers, run, predicate=None, max_rows=DEFAULT_BROADCAST_ROWS) -> JobResult:
    """Corrected customers: 66 source columns, num_competenza, ROW_N, lineage."""
    return correct_master(staging, customers, ENTITIES["REAGDG"], run, predicate, max_rows)


def correct_accounts(staging, accounts, run, predicate=None, max_rows=DEFAULT_BROADCAST_ROWS) -> JobResult:
    """Corrected accounts: 31 source columns, num_competenza, ROW_N, lineage."""
    return correct_master(staging, accounts, ENTITIES["READDR"], run, predicate, max_rows)


def correct_customer_attributes(
    staging, customers, attributes, run, predicate=None, max_rows=DEFAULT_BROADCAST_ROWS
) -> JobResult:
    return correct_attributes(staging, customers, attributes, ENTITIES["REAATN"], run, predicate, max_rows)


def correct_account_attributes(
    staging, accounts, attributes, run, predicate=None, max_rows=DEFAULT_BROADCAST_ROWS
) -> JobResult:
    return correct_attributes(staging, accounts, attributes, ENTITIES["REAATR"], run, predicate, max_rows)


def measure_corrections(records: DataFrame, amount_type: str = AMOUNT_TYPE) -> DataFrame:
    """Typed measure rows with their accrual month, idFile first."""
    return derive_accrual_period(type_measure_records(records, amount_type))


def correct_measures(staging: DataFrame, run: CorrectionRun, amount_type: str = AMOUNT_TYPE) -> JobResult:
    """Typed, lineage-stamped measure corrections of one file.

    One row per record: no month filter, join or de-duplication, so the plan
    is a single scan-and-project stage with no shuffle.
    """
    records = scan_correction_file(staging, run.file_id)
    profile = profile_file(records, MEASURE, None)
    status = status_of(profile)
    rows = measure_corrections(records, amount_type).drop("idFile")
    return _finish(status, stamp_lineage(rows, run.file_id, run.process_id), profile)


def correct_measure_source_rows(
    staging: DataFrame,
    measures: DataFrame,
    run: CorrectionRun,
    predicate: Column | str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> JobResult:
    """The 36-slot source rows a measure file names, numbered and stamped."""
    corrections = correct_measures(staging, run)
    comp = F.lit(run.competence).cast("int").alias("num_competenza")
    head = MEASURE_KEY_COLUMNS + SLOT_COLUMNS
    if not corrections.ok:
        template = measures.select(*head, comp, F.lit(0).cast("long").alias("ROW_N"), "DATA_VA")
        return _finish(corrections.status, stamp_lineage(template, run.file_id, run.process_id),
                       corrections.profile)
    selected = select_corrected_measures(measures, corrections.rows, max_rows)
    selected = apply_extra_filter(selected, predicate)
    out = selected.select(*head, comp, "DATA_VA")
    numbered = number_rows(out, MEASURES.order).select(*head, "num_competenza", "ROW_N", "DATA_VA")
    return _finish(STATUS_OK, stamp_lineage(numbered, run.file_id, run.process_id), corrections.profile)


def write_result(result: JobResult, target: str, file_id: str) -> None:
    """Writes an OK result over the file's partition (even when it has no rows).

    KO and no-data results write nothing.
    """
    if result.ok:
        write_file_partition(result.rows, target, file_id)
