"""Counts and reports on a few made-up records, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerfix.operators import reports
from ledgerfix.operators.measures import checked_measure_rows, valid_measure_rows

MADE = dt.datetime(2026, 1, 15, 10)  # requests of this day correct 202512


def customer(ndg, month=202512, bank="00101"):
    return f"01{bank}{ndg:>16}{month}"


def account(number, month=202512, bank="00101"):
    return f"02{bank}00007{number:>24}{month}"


def measure(number, bank="00101"):
    return f"03{bank}00007{number:>24}"


def payload(value, operation="T", month=202512):
    return (f"PERIODO={month};PTF_SPECCHIO=S;PROVN=SRC;COD_PRODOTTO=P;TIPO_OPERAZIONE={operation};CANALE=F;"
            f"PRODOTTO_COMM=C;PORTAFOGLIO=O;DESK_RENDICONTATIVO=D;CODICE=M1;VALORE={value}")


class World:
    """Files C (customers and their attributes), A (accounts), M and BAD (measures); EMPTY has no records."""

    def __init__(self, spark):
        records = [
            ("C", customer("1"), None), ("C", customer("1"), None), ("C", customer("2"), None),
            ("C", customer("9"), None), ("C", customer("1", 202510), None),
            ("A", account("1"), None), ("A", account("8"), None), ("A", None, None), ("A", account("1", "2025x2"), None),
            ("M", measure("1"), payload("10.5")), ("M", measure("1"), payload("-0.5")), ("M", measure("7"), payload("1")),
            ("BAD", measure("1"), payload("5")), ("BAD", measure("1"), None),
        ]
        self.staging = spark.createDataFrame(records, "idFile string, RecInput string, DatiOut string")
        requests = [(1, "REAGDG", "C"), (1, "REAGDG", "C"), (2, "REAATN", "C"), (3, "READDR", "A"), (4, "READVC", "M"),
                    (5, "READVC", "BAD"), (6, "REAGDG", "EMPTY"), (7, "READVC", "M")]
        self.requests = spark.createDataFrame(
            [(*r, MADE) for r in requests], "id long, tabella string, idFile string, ts_richiesta timestamp_ntz")
        pad = lambda x: f"{x:>16}"
        self.customers = spark.createDataFrame(
            [("00101", pad("1"), 202512, "a"), ("00101", pad("1"), 202512, "b"), ("00101", pad("2"), 202512, "a"),
             ("00101", pad("9"), 202511, "a"), ("00102", pad("9"), 202512, "a")],
            "BANCA string, NDG string, PERIODO_RIF int, STATE string")
        self.accounts = spark.createDataFrame(
            [("00101", "00007", f"{'1':>24}", 202512), ("00101", "00007", f"{'8':>24}", 202511)],
            "BANCA string, COD_UO string, NUM_PARTITA string, PERIODO_RIF int")
        self.attributes = spark.createDataFrame(
            [("00101", pad("1"), "X", "1"), ("00101", pad("1"), "Y", "2"), ("00101", pad("2"), "X", "3"),
             ("00101", pad("5"), "X", "4")], "BANCA string, NDG string, COD_ATTRIBUTO string, VALORE_ATTRIBUTO string")


@pytest.fixture(scope="module")
def world(spark):
    return World(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reconciliation(world):
    found = reports.correction_key_reconciliation(world.staging, world.requests, world.customers, world.accounts)
    # idFile, tabella, records, malformed, stale, eligible, distinct, repeated, unknown, matched
    assert rows(found) == [("A", "READDR", 4, 2, 0, 2, 2, 0, 1, 1), ("C", "REAGDG", 5, 0, 1, 4, 3, 1, 1, 3),
                           ("EMPTY", "REAGDG", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_key_reports(world):
    assert rows(reports.unmatched_correction_keys(world.staging, world.requests, world.customers)) == [
        ("C", "00101", f"{'9':>16}", 202512, 1)]
    assert rows(reports.stale_correction_records(world.staging, world.requests)) == [("C", "REAGDG", 202510, 1, -2)]
    assert rows(reports.repeated_customer_keys(world.staging, world.requests)) == [
        ("C", "00101", f"{'1':>16}", 202512, 2)]
    assert rows(reports.orphan_customer_attributes(world.attributes, world.customers)) == [
        ("00101", f"{'5':>16}", "X", "4")]
    assert rows(reports.correction_volume_by_bank(world.staging, world.requests)) == [
        ("account", "00101", 3, 1), ("account", None, 1, 1), ("customer", "00101", 5, 1), ("measure", "00101", 5, 2)]


def test_measure_reports(world):
    checked = checked_measure_rows(world.staging, world.requests)
    # File BAD has a malformed record, so none of its rows counts; file M counts once though requested twice.
    assert rows(reports.measure_correction_totals(checked)) == [(101, 202512, "M1", 3, Decimal("11.000000"))]
    assert rows(reports.backdated_measure_corrections(checked)) == []
    assert rows(reports.unknown_measure_accounts(valid_measure_rows(world.staging, world.requests), world.accounts)) == [
        ("M", 101, "00007", f"{'7':>24}", 202512, 1)]


def test_backdated_corrections(spark, world):
    records = [("M", measure("1"), payload("2", "__2503")), ("M", measure("1"), payload("0.25", "__2503")),
               ("M", measure("1"), payload("7")), ("BAD", measure("1"), payload("9", "__2503")), ("BAD", None, None)]
    staging = spark.createDataFrame(records, "idFile string, RecInput string, DatiOut string")
    # March accrues nine months before December.
    assert rows(reports.backdated_measure_corrections(checked_measure_rows(staging, world.requests))) == [
        (202512, 9, 2, Decimal("2.250000"))]
