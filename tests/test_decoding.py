"""Record decoding, payload extraction, accrual months and validation on
hand-written records, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerfix.functions.periods import previous_month
from ledgerfix.operators.accrual import derive_accrual_period
from ledgerfix.operators.decode import (
    decode_account_keys, decode_customer_keys, decode_measure_keys, extract_measure_payload,
    type_measure_records,
)
from ledgerfix.operators.measures import check_and_type_records
from ledgerfix.operators.validate import malformed_reason
from ledgerfix.specs import PAYLOAD_KEYS

CUSTOMER = "01010050000000000000042200012"
ACCOUNT = "020100500007000000000000000000000123200012"
MEASURE = "030100500007000000000000000000000123"
PAYLOAD = ("PERIODO=200012;PTF_SPECCHIO=€1;PROVN=SRC;COD_PRODOTTO=P9;TIPO_OPERAZIONE=__0003;CANALE=F;"
           "PRODOTTO_COMM=;PORTAFOGLIO=S2;DESK_RENDICONTATIVO=D1;CODICE=M1;VALORE=-12.50")


def records(spark, rows):
    return spark.createDataFrame(rows, "idFile string, RecInput string, DatiOut string")


def test_previous_month_crosses_the_year():
    assert previous_month(dt.date(2026, 1, 15)) == 202512
    assert previous_month(dt.date(2025, 7, 1)) == 202506


def test_customer_key(spark):
    row = decode_customer_keys(records(spark, [("f", CUSTOMER, None)])).first()
    assert (row.BANCA, row.NDG, row.PERIODO_RIF) == ("01005", "0000000000000042", 200012)


def test_account_key(spark):
    row = decode_account_keys(records(spark, [("f", ACCOUNT, None)])).first()
    assert (row.BANCA, row.COD_UO, row.NUM_PARTITA, row.PERIODO_RIF) == (
        "01005", "00007", "000000000000000000000123", 200012)


def test_prefix_and_trailing_text_are_ignored_and_spaces_kept(spark):
    rows = [("f", "XX" + CUSTOMER[2:] + " trailing", None),
            ("f", "01" + "01005" + "  00000000000042" + "200012", None)]
    out = decode_customer_keys(records(spark, rows)).orderBy("NDG").collect()
    assert [r.NDG for r in out] == ["  00000000000042", "0000000000000042"]
    assert all(r.PERIODO_RIF == 200012 for r in out)


def test_cut_and_bad_months(spark):
    rows = [("f", CUSTOMER[:27], None), ("f", CUSTOMER[:23], None), ("f", CUSTOMER[:23] + "20AB12", None),
            ("f", None, None), ("f", CUSTOMER[:23] + "+20012", None)]
    out = decode_customer_keys(records(spark, rows)).collect()
    assert [r.PERIODO_RIF for r in out] == [2000, None, None, None, 20012]
    assert out[1].NDG == "0000000000000042" and out[3].BANCA is None


def test_measure_key_bank_is_integer(spark):
    rows = [("f", MEASURE, PAYLOAD), ("f", "03001010000", PAYLOAD), ("f", "03AB101", PAYLOAD)]
    out = decode_measure_keys(records(spark, rows)).collect()
    assert [r.BANCA for r in out] == [1005, 101, None]
    assert out[1].NUM_PARTITA == "" and out[1].COD_UO == "0000"


def test_payload_values(spark):
    df = records(spark, [("f", MEASURE, PAYLOAD)])
    row = type_measure_records(df).first()
    assert row.BANCA == 1005 and row.PRODOTTO_COMM == "" and row.PTF_SPECCHIO == "€1"
    assert row.VALORE == Decimal("-12.5") and row.PERIODO_RIF == 200012
    assert derive_accrual_period(type_measure_records(df)).first().PERIODO_COMP == 200003


@pytest.mark.parametrize("payload,key,value", [
    ("SUB_CANALE=X;CANALE=Y", "CANALE", "X"),
    ("CANALE=A;CANALE=B", "CANALE", "A"),
    ("PORTAFOGLIO=A€1", "PORTAFOGLIO", "A"),
    ("PTF_SPECCHIO=€1x;", "PTF_SPECCHIO", "€1x"),
    ("VALORE=12,50", "VALORE", "12"),
    ("VALORE=1e5", "VALORE", "1"),
    ("canale=X", "CANALE", None),
    ("CANALE=", "CANALE", ""),
    ("CANALE=Àb", "CANALE", ""),
])
def test_payload_extraction_rules(spark, payload, key, value):
    row = extract_measure_payload(records(spark, [("f", MEASURE, payload)])).first()
    assert row[key] == value


def test_payload_order_and_separators_do_not_matter(spark):
    pairs = PAYLOAD.split(";")
    spaced = " ".join(reversed(pairs))
    piped = "|".join(pairs[3:] + pairs[:3])
    df = records(spark, [("a", MEASURE, PAYLOAD), ("b", MEASURE, spaced), ("c", MEASURE, piped)])
    rows = [tuple(r)[1:] for r in type_measure_records(df).collect()]
    assert rows[0] == rows[1] == rows[2]


@pytest.mark.parametrize("operation,expected", [
    ("__2503", 202503), ("____03", 202003), ("__AB", None), ("A__12", 200012), ("OP01", 200012),
    ("___03", None),
])
def test_accrual_period(spark, operation, expected):
    payload = PAYLOAD.replace("TIPO_OPERAZIONE=__0003", f"TIPO_OPERAZIONE={operation}")
    row = derive_accrual_period(type_measure_records(records(spark, [("f", MEASURE, payload)]))).first()
    assert row.PERIODO_COMP == expected
    assert row.TIPO_OPERAZIONE == operation


@pytest.mark.parametrize("record,payload,reason", [
    (MEASURE, PAYLOAD, None),
    (None, PAYLOAD, "null record"),
    ("03AB1", PAYLOAD, "bank is not an integer"),
    (MEASURE, None, "null payload"),
    (MEASURE, PAYLOAD.replace("CANALE=F;", ""), "payload lacks CANALE="),
    (MEASURE, PAYLOAD.replace("CANALE=", "canale="), "payload lacks CANALE="),
    (MEASURE, PAYLOAD.replace("PERIODO=200012", "PERIODO=X200012"), "PERIODO is not an integer"),
    (MEASURE, PAYLOAD.replace("VALORE=-12.50", "VALORE="), "VALORE is empty"),
    (MEASURE, PAYLOAD.replace("VALORE=-12.50", "VALORE=1_000"), "VALORE contains '_'"),
    (MEASURE, PAYLOAD.replace("VALORE=-12.50", "VALORE=12.5-"), "VALORE is not a decimal number"),
    (MEASURE, PAYLOAD.replace("VALORE=-12.50", "VALORE=12,50"), None),
    ("039999900007", PAYLOAD, None),
])
def test_measure_validation(spark, record, payload, reason):
    df = records(spark, [("f", record, payload)])
    assert df.select(malformed_reason("measure").alias("r")).first().r == reason


def test_exact_amounts(spark):
    payload = PAYLOAD.replace("VALORE=-12.50", "VALORE=1234567.89")
    assert type_measure_records(records(spark, [("f", MEASURE, payload)])).first().VALORE == Decimal("1234567.89")
    payload = PAYLOAD.replace("VALORE=-12.50", "VALORE=+7.00")
    assert type_measure_records(records(spark, [("f", MEASURE, payload)])).first().VALORE == Decimal("7")


def test_key_validation(spark):
    df = records(spark, [("f", CUSTOMER, None), ("f", CUSTOMER[:27], None), ("f", CUSTOMER[:23], None),
                         ("f", None, None), ("f", CUSTOMER[:23] + "20AB12", None)])
    reasons = [r.r for r in df.select(malformed_reason("customer").alias("r")).collect()]
    assert reasons == [None, None, "month field is not an integer", "null record",
                       "month field is not an integer"]


def test_decoders_stay_in_one_stage(spark):
    df = records(spark, [("f", MEASURE, PAYLOAD)])
    plan = derive_accrual_period(type_measure_records(df))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_checks_and_typed_columns_share_one_search_for_each_key(spark):
    """The payload below is made up; the second record lacks its last key."""
    df = records(spark, [("f", MEASURE, PAYLOAD), ("f", MEASURE, PAYLOAD.replace("VALORE=", "VALUE="))])
    checked = check_and_type_records(df)
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == len(PAYLOAD_KEYS)
    assert [(r.malformed, r.VALORE, r.PERIODO_COMP) for r in checked.collect()] == [
        (False, Decimal("-12.5"), 200003), (True, None, 200003)]
