"""Valid measure corrections across all requested measure files.

A measure file loads only when none of its records is malformed. The set of
passing files is computed with one partial aggregation per file, so the
typed rows of every passing file come from a single scan with a semi join,
each file once however often it is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.accrual import derive_accrual_period
from ledgerfix.operators.decode import measure_row_columns, payload_values
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerfix.operators.layouts import records_of_layout
from ledgerfix.operators.validate import malformed_reason, measure_record_reason
from ledgerfix.specs import AMOUNT_TYPE, MEASURE


def passing_measure_files(staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Measure files with records and without a malformed record."""
    recs = records_of_layout(staging, requests, MEASURE, max_rows)
    return (
        recs.groupBy("idFile")
        .agg(F.count_if(malformed_reason(MEASURE).isNotNull()).alias("bad"))
        .where(F.col("bad") == 0)
        .select("idFile")
    )


def check_and_type_records(
    records: DataFrame, amount_type: str = AMOUNT_TYPE, keep: tuple[str, ...] = ("idFile",)
) -> DataFrame:
    """(kept columns, malformed, 14 typed columns, PERIODO_COMP) of every measure record.

    Searching the payload is the costly part. Its values become columns first, so that
    the checks and the typed columns share one search for each key.
    """
    texts = payload_values()
    found = records.select(*keep, "RecInput", "DatiOut", *[text.alias(k) for k, text in texts.items()])
    values = {k: F.col(k) for k in texts}
    return derive_accrual_period(found.select(
        *keep, measure_record_reason(values).isNotNull().alias("malformed"), *measure_row_columns(amount_type, values)))


def checked_measure_rows(
    staging: DataFrame, requests: DataFrame, amount_type: str = AMOUNT_TYPE,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """(idFile, 14 typed columns, PERIODO_COMP, malformed) of every record of requested measure files."""
    return check_and_type_records(records_of_layout(staging, requests, MEASURE, max_rows), amount_type)


def valid_measure_rows(
    staging: DataFrame, requests: DataFrame, amount_type: str = AMOUNT_TYPE,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """(idFile, 14 typed columns, PERIODO_COMP) of every passing measure file.

    Every record is decoded and checked once, and the result is pinned with a
    reliable checkpoint; the file verdicts and the rows both read it.
    """
    decoded = checked_measure_rows(staging, requests, amount_type, max_rows).checkpoint()
    passing = decoded.groupBy("idFile").agg(F.max("malformed").alias("malformed")).where("not malformed")
    # At most one row per requested file.
    files, _ = broadcast_if_bounded(passing.select("idFile"), max_rows, known_rows=requests.count())
    return decoded.join(files, "idFile", "left_semi").drop("malformed")
