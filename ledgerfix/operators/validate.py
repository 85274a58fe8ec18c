"""Finding the records that make a correction file fail.

A malformed record aborts its whole file before anything is written, so the
checks run over every record of the file, whatever its month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.payload import has_key
from ledgerfix.functions.text import field_text, is_decimal_text, is_integer_text
from ledgerfix.operators.decode import payload_values
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS
from ledgerfix.operators.layouts import records_with_layouts
from ledgerfix.specs import ACCOUNT, CUSTOMER, KEY_LAYOUTS, MEASURE, MEASURE_KEY, PAYLOAD_KEYS



def _first(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    return F.coalesce(*[F.when(bad, F.lit(reason)) for bad, reason in checks])


def key_record_reason(layout: str) -> Column:
    month = KEY_LAYOUTS[layout].month_field
    return _first(
        (F.col("RecInput").isNull(), "null record"),
        (~is_integer_text(field_text(F.col("RecInput"), month)), "month field is not an integer"),
    )


def measure_record_reason(values: dict[str, Column] | None = None) -> Column:
    """The reason from the record text, and from payload `values` if they were extracted before."""
    values = values or payload_values()
    bank, valore = MEASURE_KEY.fields[0], values["VALORE"]
    checks = [
        (F.col("RecInput").isNull(), "null record"),
        (~is_integer_text(field_text(F.col("RecInput"), bank)), "bank is not an integer"),
        (F.col("DatiOut").isNull(), "null payload"),
    ]
    checks += [(~has_key(F.col("DatiOut"), k), f"payload lacks {k}=") for k in PAYLOAD_KEYS]
    checks += [
        (~is_integer_text(values["PERIODO"]), "PERIODO is not an integer"),
        (valore == "", "VALORE is empty"),
        (valore.contains("_"), "VALORE contains '_'"),
        (~is_decimal_text(valore), "VALORE is not a decimal number"),
    ]
    return _first(*checks)


def malformed_reason(layout: str) -> Column:
    """Why a record of `layout` is malformed, or null when it is well-formed."""
    return measure_record_reason() if layout == MEASURE else key_record_reason(layout)


def malformed_reason_by_layout(layout: Column) -> Column:
    return (
        F.when(layout == CUSTOMER, malformed_reason(CUSTOMER))
        .when(layout == ACCOUNT, malformed_reason(ACCOUNT))
        .when(layout == MEASURE, malformed_reason(MEASURE))
    )


def find_malformed_records(
    staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row per malformed record and layout of every requested file."""
    records = records_with_layouts(staging, requests, max_rows)
    return (
        records.select(
            "idFile", "RecInput", "DatiOut", "layout",
            malformed_reason_by_layout(F.col("layout")).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
