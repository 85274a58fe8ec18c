"""Properties: encoding then decoding a record returns its fields, payload
order and separators do not matter, and repeating keys changes no selection.
Each example set is checked with one Spark job over all its records."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfix.operators.decode import decode_account_keys, decode_customer_keys, extract_measure_payload
from ledgerfix.operators.select import select_by_keys

SETTINGS = settings(max_examples=8, deadline=None)
TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), min_size=0, max_size=30)


def fixed(n):
    return st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")), min_size=n, max_size=n)


MONTH = st.integers(min_value=0, max_value=999_999)


@SETTINGS
@given(st.lists(st.tuples(fixed(2), fixed(5), fixed(16), MONTH, TEXT), min_size=1, max_size=40))
def test_customer_keys_round_trip(spark, records):
    rows = [("f", f"{p}{b}{n}{m:06d}{tail}", None) for p, b, n, m, tail in records]
    df = spark.createDataFrame(rows, "idFile string, RecInput string, DatiOut string")
    got = [(r.BANCA, r.NDG, r.PERIODO_RIF) for r in decode_customer_keys(df).collect()]
    assert got == [(b, n, m) for _, b, n, m, _ in records]


@SETTINGS
@given(st.lists(st.tuples(fixed(2), fixed(5), fixed(5), fixed(24), MONTH), min_size=1, max_size=40))
def test_account_keys_round_trip(spark, records):
    rows = [("f", f"{p}{b}{u}{a}{m:06d}", None) for p, b, u, a, m in records]
    df = spark.createDataFrame(rows, "idFile string, RecInput string, DatiOut string")
    got = [(r.BANCA, r.COD_UO, r.NUM_PARTITA, r.PERIODO_RIF) for r in decode_account_keys(df).collect()]
    assert got == [(b, u, a, m) for _, b, u, a, m in records]


CODE = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcxyz0123456789_.+-", min_size=0, max_size=8)
SEPARATORS = [";", "; ", " ", "|", ","]
KEYS = ["PERIODO", "PTF_SPECCHIO", "PROVN", "COD_PRODOTTO", "TIPO_OPERAZIONE", "CANALE", "PRODOTTO_COMM",
        "PORTAFOGLIO", "DESK_RENDICONTATIVO", "CODICE", "VALORE"]


@SETTINGS
@given(st.lists(st.tuples(st.lists(CODE, min_size=11, max_size=11), st.integers(0, 10_000)),
                min_size=1, max_size=20))
def test_payload_order_and_separators_do_not_matter(spark, payloads):
    rows, want = [], []
    for values, seed in payloads:
        rnd = random.Random(seed)
        pairs = dict(zip(KEYS, values))
        # Keys that are suffixes of others would capture each other's values.
        pairs["VALORE"] = "".join(ch for ch in pairs["VALORE"] if ch in "0123456789_.+-")
        order = KEYS[:]
        for variant in range(3):
            rnd.shuffle(order)
            sep = rnd.choice(SEPARATORS)
            text = sep.join(f"{k}={pairs[k]}" for k in order)
            rows.append((f"f{len(want)}-{variant}", "03", text))
        want.append(tuple(pairs[k] for k in KEYS))
    df = spark.createDataFrame(rows, "idFile string, RecInput string, DatiOut string")
    got = {}
    for r in extract_measure_payload(df).collect():
        got.setdefault(r.idFile.split("-")[0], set()).add(tuple(r[k] for k in KEYS))
    assert [got[f"f{i}"] for i in range(len(want))] == [{w} for w in want]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3)), min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["a", "b", "z"]), st.integers(0, 3)), min_size=0, max_size=10),
       st.integers(1, 4))
def test_repeating_keys_changes_no_selection(spark, source, keys, times):
    src = spark.createDataFrame(source, "k string, m int")
    once = spark.createDataFrame(keys, "k string, m int")
    many = spark.createDataFrame(keys * times, "k string, m int")
    a = sorted(tuple(r) for r in select_by_keys(src, once, ["k", "m"]).collect())
    b = sorted(tuple(r) for r in select_by_keys(src, many, ["k", "m"]).collect())
    assert a == b == sorted(r for r in source if r in set(keys))
