"""Decoding correction records into typed keys and measure rows.

All decoders are single `select`s over the staging table: no shuffle, no
Python, and one output row per record (repeats kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.payload import payload_value
from ledgerfix.functions.text import amount_from_text, decode_field, integer_from_text
from ledgerfix.specs import (
    ACCOUNT_KEY, AMOUNT_TYPE, CUSTOMER_KEY, MEASURE_KEY, MEASURE_ROW_COLUMNS, PAYLOAD_KEYS,
    KeyLayout,
)



def decode_keys(records: DataFrame, layout: KeyLayout, keep: tuple[str, ...] = ("idFile",)) -> DataFrame:
    """One decoded key per record. The 2-character prefix and any text after
    the last field are ignored; text fields keep their spaces."""
    return records.select(*keep, *[decode_field(F.col("RecInput"), f).alias(f.name) for f in layout.fields])


def decode_customer_keys(records: DataFrame) -> DataFrame:
    """(idFile, BANCA, NDG, PERIODO_RIF) of customer-layout records."""
    return decode_keys(records, CUSTOMER_KEY)


def decode_account_keys(records: DataFrame) -> DataFrame:
    """(idFile, BANCA, COD_UO, NUM_PARTITA, PERIODO_RIF) of account-layout records."""
    return decode_keys(records, ACCOUNT_KEY)


def decode_measure_keys(records: DataFrame) -> DataFrame:
    """(idFile, BANCA int, COD_UO, NUM_PARTITA) of measure-layout records.

    The bank becomes an integer, so leading zeros are lost ('00101' gives 101).
    """
    return decode_keys(records, MEASURE_KEY)


def extract_measure_payload(records: DataFrame) -> DataFrame:
    """The eleven payload values of each record, as text (null when absent)."""
    return records.select(
        "idFile", "RecInput", *[payload_value(F.col("DatiOut"), k).alias(k) for k in PAYLOAD_KEYS]
    )


def payload_values() -> dict[str, Column]:
    """The eleven payload values of a record, by key, computed from its text."""
    return {k: payload_value(F.col("DatiOut"), k) for k in PAYLOAD_KEYS}


def measure_row_columns(amount_type: str = AMOUNT_TYPE, values: dict[str, Column] | None = None) -> list:
    """The 14 typed measure columns, from the record text or from payload `values` extracted before."""
    values = values or payload_values()
    typed = {f.name: decode_field(F.col("RecInput"), f) for f in MEASURE_KEY.fields}
    typed["PERIODO_RIF"] = integer_from_text(values["PERIODO"])
    for key in PAYLOAD_KEYS:
        if key in ("PERIODO", "VALORE"):
            continue
        typed[key] = values[key]
    typed["VALORE"] = amount_from_text(values["VALORE"], amount_type)
    return [typed[c].alias(c) for c in MEASURE_ROW_COLUMNS]


def type_measure_records(records: DataFrame, amount_type: str = AMOUNT_TYPE) -> DataFrame:
    """(idFile, 14 typed columns) for every record, well-formed or not."""
    return records.select("idFile", *measure_row_columns(amount_type))
