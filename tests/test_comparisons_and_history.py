"""Histories, differences, shifts, suggestions and group totals against plain loops over whole tables and rows written by hand."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerfix.operators.apply import build_measure_correction_history, conflicting_measure_corrections
from ledgerfix.operators.differences import changed_values, find_differences
from ledgerfix.operators.shifts import find_shift
from ledgerfix.operators.suggestions import numbers_one_edit_away, suggest_account_keys, unknown_account_keys
from ledgerfix.plans import folder
from ledgerfix.sources.tables import Tables
from ledgerfix.specs import (
    ACCOUNTS, CUSTOMERS, MEASURE_KEY_COLUMNS, MEASURE_KEY_TO_CORRECTION, MEASURE_SOURCE_COLUMNS, SLOT_COLUMNS,
)
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
VALUE = [*MEASURE_KEY_TO_CORRECTION.values(), "PERIODO_COMP"]


def replay(corrections, requests):
    """The amounts in force after every request, by running the requests one after another."""
    files = collections.defaultdict(dict)
    for r in corrections:
        if r.PERIODO_COMP is not None:
            key = tuple(r[c] for c in VALUE)
            files[r.idFile][key] = max(r.VALORE, files[r.idFile].get(key, r.VALORE))
    amounts, states = {}, {}
    for i, name in sorted({(r.id, r.idFile) for r in requests if r.tabella == "READVC"}):
        amounts = amounts | files[name]
        states[i] = amounts
    return states


def check_history(rows, states):
    assert states
    for i, amounts in states.items():
        held = [(tuple(r[c] for c in VALUE), r.VALORE) for r in rows if r.from_id <= i and (r.to_id is None or r.to_id > i)]
        assert len(held) == len(amounts) and dict(held) == amounts
    stretches = {(tuple(r[c] for c in VALUE), r.to_id): r.VALORE for r in rows}
    assert all(stretches.get((tuple(r[c] for c in VALUE), r.from_id)) != r.VALORE for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_a_replay_of_all_requests(spark, scale):
    t = Tables(spark, data_dir(scale))
    corrections = folder.measure_corrections_by_request(t).collect()
    check_history(folder.build_measure_correction_history(spark, data_dir(scale)).collect(), replay(corrections, t.semaforo.collect()))


def test_history_of_repeated_and_equal_amounts(spark):
    same = dict.fromkeys(MEASURE_KEY_TO_CORRECTION.values(), "x") | {"BANCA": 1}
    rows = [same | {"idFile": f, "PERIODO_COMP": m, "VALORE": Decimal(v)} for f, m, v in
            [("a", 202501, "7.0"), ("a", 202501, "5"), ("b", 202501, "7.00"), ("c", 202501, "8"), ("c", None, "9")]]
    schema = ", ".join(f"{c} {'int' if c in ('BANCA', 'PERIODO_COMP') else 'decimal(24,6)' if c == 'VALORE' else 'string'}" for c in rows[0])
    requests = spark.createDataFrame(
        [(1, "a", "READVC"), (2, "b", "READVC"), (3, "c", "READVC"), (3, "c", "READVC"), (4, "a", "READVC"), (5, "c", "READDR")],
        "id long, idFile string, tabella string")
    got = build_measure_correction_history(spark.createDataFrame([tuple(r.values()) for r in rows], schema), requests).collect()
    assert sorted((int(r.VALORE), r.from_id, r.to_id) for r in got) == [(7, 1, 3), (7, 4, None), (8, 3, 4)]


def test_conflicts_bring_only_contested_values_together(spark):
    key = list(MEASURE_KEY_TO_CORRECTION.values())
    schema = ", ".join(f"{c} {'int' if c == 'BANCA' else 'string'}" for c in key)
    row = lambda code, month, value, file, request, **other: tuple(
        (dict.fromkeys(key, "x") | {"BANCA": 1, "CODICE": code} | other)[c] for c in key) + (
        month, None if value is None else Decimal(value), file, request)
    corrections = spark.createDataFrame([
        row("equal", 202501, "7.0", "a", 1), row("equal", 202501, "7.00", "b", 2), row("equal", 202502, "8", "b", 2),
        row("many", 202501, "5", "a", 1), row("many", 202501, "5", "a", 1), row("many", 202501, "9", "a", 1),
        row("many", 202501, "3", "b", 2), row("many", 202501, "5", "b", 2), row("many", 202501, None, "b", 2),
        row(None, 202501, "1", "a", 1, BANCA=None), row(None, 202501, "2", "a", 1, BANCA=None), row("", 202501, "3", "a", 1, BANCA=None),
        row("no month", None, "1", "a", 1), row("no month", None, "2", "b", 2), row("no amount", 202501, None, "a", 1),
        row("no amount", 202501, "4", "b", 2)], f"{schema}, PERIODO_COMP int, VALORE decimal(24,6), idFile string, request_id long")
    found = conflicting_measure_corrections(corrections)
    assert {(r.BANCA, r.CODICE, r.PERIODO_COMP, r.records, r.files, r.amounts, int(r.lowest), int(r.highest), r.last_file, int(r.last_amount))
            for r in found.collect()} == {(1, "many", 202501, 6, 2, 3, 3, 9, "b", 5), (None, None, 202501, 2, 1, 2, 1, 2, "a", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "Expand" not in plan


def counting_rows(rows, entity):
    """The row that counts for every key."""
    low = lambda v: (v is not None, v if v is not None else 0)
    out = {}
    for r in rows:
        rank = (-(r.DATA_INS or dt.date.min).toordinal(), [low(r[c]) for c in entity.columns])
        key = tuple(r[c] for c in entity.key)
        if key not in out or rank < out[key][0]:
            out[key] = (rank, r)
    return {k: r for k, (_, r) in out.items()}


def expected_differences(source, master, entity):
    text = lambda v: None if v is None else f"{v:.6f}" if isinstance(v, Decimal) else str(v)
    s, m = counting_rows(source, entity), counting_rows(master, entity)
    out = [(*k, "missing", None, None, None) for k in s.keys() - m.keys()]
    out += [(*k, "extra", None, None, None) for k in m.keys() - s.keys()]
    return out + [(*k, "changed", c, text(m[k][c]), text(s[k][c])) for k in s.keys() & m.keys()
                  for c in entity.columns if c != "DATA_INS" and s[k][c] != m[k][c]]


@pytest.mark.parametrize("scale", SCALES)
def test_differences_equal_a_comparison_of_all_columns(spark, scale):
    t = Tables(spark, data_dir(scale))
    got = folder.find_master_differences(spark, data_dir(scale)).collect()
    for entity in (CUSTOMERS, ACCOUNTS):
        source, master = t.read(entity.source), t.read(f"master_{entity.source}")
        assert list(entity.columns) == source.columns
        want = expected_differences(source.collect(), master.collect(), entity)
        rows = [(*(r[c] for c in entity.key), *tuple(r)[6:]) for r in got if r.tabella == entity.code]
        assert {r[len(entity.key)] for r in want} >= {"missing", "changed"}
        assert collections.Counter(rows) == collections.Counter(want)


def test_differences_of_moved_values_and_ties(spark):
    schema = ", ".join(f"{c} {'int' if c == 'PERIODO_RIF' else 'date' if c.startswith('DATA') else 'string'}" for c in ACCOUNTS.columns)
    row = lambda **values: tuple(({"BANCA": "1", "COD_UO": "2", "PERIODO_RIF": 202501} | values).get(c) for c in ACCOUNTS.columns)
    table = lambda *rows: spark.createDataFrame(list(rows), schema)
    day = dt.date(2025, 2, 1)
    source = table(row(NUM_PARTITA="moved", NDG="a"), row(NUM_PARTITA="empty"), row(NUM_PARTITA="tie", NDG="b"), row(NUM_PARTITA="tie", NDG="a"),
                   row(NUM_PARTITA="dated", NDG="old"), row(NUM_PARTITA="dated", NDG="new", DATA_INS=day))
    master = table(row(NUM_PARTITA="moved", FORMA_TECNICA="a"), row(NUM_PARTITA="empty", NDG=""), row(NUM_PARTITA="tie", NDG="a", DATA_INS=day),
                   row(NUM_PARTITA="dated", NDG="new"), row(NUM_PARTITA="gone"), row(NUM_PARTITA="gone", NDG="a"))
    names = ["NUM_PARTITA", "difference", "column_name", "master_value", "source_value"]
    differences = lambda a, b: {tuple(r) for r in find_differences(a, b, ACCOUNTS).select(*names).collect()}
    assert differences(source, master) == {
        ("empty", "changed", "NDG", "", None), ("gone", "extra", None, None, None),
        ("moved", "changed", "FORMA_TECNICA", "a", None), ("moved", "changed", "NDG", None, "a")}
    assert ("gone", "missing", None, None, None) in differences(master, source)
    assert find_differences(source, source, ACCOUNTS).count() == 0


def test_differences_pick_contested_rows_by_a_short_hash(spark):
    schema = ", ".join(f"{c} {'int' if c == 'PERIODO_RIF' else 'date' if c.startswith('DATA') else 'string'}" for c in ACCOUNTS.columns)
    row = lambda number, owner, branch="2": tuple(
        {"BANCA": "1", "COD_UO": branch, "NUM_PARTITA": number, "PERIODO_RIF": 202501, "NDG": owner}.get(c) for c in ACCOUNTS.columns)
    table = lambda *rows: spark.createDataFrame(list(rows), schema)
    source = table(row("5", "a"), row("5", "a"), row(None, "a"), row("6", "a", None), row("7", "a"), row("8", "a"))
    master = table(row("5", "b"), row(None, "b"), row("7", "a"), row("9", "a"))
    got = find_differences(source, master, ACCOUNTS).select("COD_UO", "NUM_PARTITA", "difference", "master_value", "source_value")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter([
        ("2", "5", "changed", "b", "a"), (None, "6", "missing", None, None), ("2", "8", "missing", None, None), ("2", "9", "extra", None, None)])
    # Keys on one side only are no change, even if they are looked up.
    changed = changed_values(source, master, source.select(*ACCOUNTS.key), ACCOUNTS)
    assert [(r.NUM_PARTITA, r.column_name) for r in changed.collect()] == [("5", "NDG")]
    joins = [x for x in changed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LeftSemi" in x]
    assert joins and all("hash" in x and "NUM_PARTITA" not in x for x in joins)


def slow_shift(values):
    """The split with the least squares around both means, in fractions."""
    if len(values) < 6 or len(set(values)) == 1:
        return None
    mean = lambda part: Fraction(sum(part)) / len(part)
    squares = lambda part: sum((v - mean(part)) ** 2 for v in part)
    values = [Fraction(v) for v in values]
    rest, k = min((squares(values[:k]) + squares(values[k:]), k) for k in range(3, len(values) - 2))
    apart = mean(values[:k]) - mean(values[k:])
    return k if apart**2 > 9 * rest / (len(values) - 2) else None


@pytest.mark.parametrize("scale", SCALES)
def test_shifts_equal_a_search_in_fractions(spark, scale):
    want = collections.Counter()
    for r in Tables(spark, data_dir(scale)).readvc.collect():
        history = [(i, r[f"VALORE_P{i:02d}"]) for i in range(36, 0, -1) if r[f"VALORE_P{i:02d}"] is not None]
        values = [v for _, v in history]
        k = slow_shift(values)
        if k is not None:
            means = (round(math.fsum(part) / len(part), 5) for part in (values[:k], values[k:]))
            want[(*(r[c] for c in MEASURE_KEY_COLUMNS), history[k][0], *means)] += 1
    got = folder.find_measure_level_shifts(spark, data_dir(scale)).collect()
    assert want and collections.Counter((*tuple(r)[:-2], round(r.mean_before, 5), round(r.mean_after, 5)) for r in got) == want


def test_shifts_of_ties_and_large_amounts():
    amounts = lambda *values: [Decimal(v) for v in values]
    assert find_shift(amounts(1, 1, 1, 5, 5, 5)) == 3
    assert find_shift(amounts(5, 5, 5, 5, 5)) is None
    assert find_shift(amounts(4, 4, 4, 4, 4, 4)) is None
    tied = amounts(0, 0, 0, 0, 9, 9, 9, 9, 0, 0, 0, 0)
    assert slow_shift(tied) == find_shift(tied)
    large = [Decimal(10) ** 17 + Decimal(v) / 10**6 for v in (1, 1, 2, 1, 9, 9, 8, 9, 9)]
    assert find_shift(large) == slow_shift(large) == 4
    assert find_shift([v * 3 for v in large]) == 4


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_suggestions(unknown, accounts):
    out = set()
    for b, u, n, m in unknown:
        for fb, fu, fn, fm in accounts:
            if fm == m:
                if (u, n) == (fu, fn) and b != fb:
                    out.add((b, u, n, m, fb, fu, fn, "bank"))
                elif (b, n) == (fb, fn) and u != fu:
                    out.add((b, u, n, m, fb, fu, fn, "branch"))
                elif (b, u) == (fb, fu) and one_edit(n, fn):
                    out.add((b, u, n, m, fb, fu, fn, "number"))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_equal_a_comparison_with_all_accounts(spark, scale):
    t = Tables(spark, data_dir(scale))
    files = {r.idFile for r in t.semaforo.collect() if r.tabella == "READDR"}
    named = {tuple(r)[1:] for r in folder.decode_account_keys(spark, data_dir(scale)).collect() if r.idFile in files and r.PERIODO_RIF is not None}
    accounts = set(map(tuple, t.readdr.select(*ACCOUNTS.key).collect()))
    got = sorted(map(tuple, folder.suggest_account_keys(spark, data_dir(scale)).collect()))
    assert got == expected_suggestions(named - accounts, accounts)


def test_suggestions_for_every_kind_of_slip(spark):
    record = lambda bank, branch, number: ("f", f"02{bank:<5}{branch:<5}{number}202501"[:42], None)
    numbers = ["0" * 23 + "1", "0" * 22 + "12", "a" * 24]
    staging = [record("1", "A", n) for n in numbers] + [record("1", "A", numbers[0])] + [("f", None, None)]
    stored = [("1    ", "A    ", n, 202501) for n in
              ["0" * 24, "0" * 22 + "1", "0" * 22 + "21", "0" * 22 + "122", "a" * 23, "a" * 25, "a" * 23 + "b", "a" * 22, "", "é" + "a" * 23]]
    stored += [("2    ", "A    ", "a" * 24, 202501), ("1    ", "B    ", "a" * 24, 202501), ("2    ", "B    ", "a" * 24, 202501),
               ("2    ", "A    ", "a" * 24, 202502)]
    got = suggest_account_keys(
        spark.createDataFrame(staging, "idFile string, RecInput string, DatiOut string"),
        spark.createDataFrame([(1, "READDR", "f")], "id long, tabella string, idFile string"),
        spark.createDataFrame(stored * 2, "BANCA string, COD_UO string, NUM_PARTITA string, PERIODO_RIF int"))
    want = expected_suggestions([("1    ", "A    ", n, 202501) for n in numbers], stored)
    assert {r[-1] for r in want} == {"bank", "branch", "number"} and len(want) > 8
    assert sorted(map(tuple, got.collect())) == want


def test_numbers_meet_by_pieces_and_keys_in_one_grouping(spark):
    schema = "BANCA string, COD_UO string, NUM_PARTITA string, PERIODO_RIF int"
    number = "0000000000000000050ab006"
    slips = [number[:i] + "x" + number[i + 1:] for i in range(24)]
    swapped, far = number[:19] + "ba" + number[21:], "xx" + number[2:]
    stored = spark.createDataFrame(
        [("1", "A", n, 202501) for n in [*slips, *slips, swapped, far, None, ""]] + [(None, "A", slips[0], 202501)], schema)
    found = numbers_one_edit_away(spark.createDataFrame([("1", "A", number, 202501)], schema), stored)
    assert sorted(r.FOUND for r in found.collect()) == sorted(slips)
    wanted = [f"021    A    {n}202501" for n in (number, number, slips[0])]
    unknown = unknown_account_keys(
        spark.createDataFrame([("f", r, None) for r in wanted], "idFile string, RecInput string, DatiOut string"),
        spark.createDataFrame([(1, "READDR", "f")], "id long, tabella string, idFile string"),
        stored.replace({"1": "1    ", "A": "A    "}, subset=["BANCA", "COD_UO"]))
    assert [r.NUM_PARTITA for r in unknown.collect()] == [number]
    assert "LeftAnti" not in unknown._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("scale", SCALES)
def test_group_totals_equal_a_walk_over_all_measures(spark, scale):
    t = Tables(spark, data_dir(scale))
    month = folder.latest_customer_month(t)
    roots = {(r.BANCA, r.NDG): (r.ROOT_BANCA, r.ROOT_NDG) for r in folder.resolve_prevailing_customers(spark, data_dir(scale)).collect()}
    owners = {}
    for r in t.readdr.where(f"PERIODO_RIF = {month}").collect():
        rank = (-(r.DATA_INS or dt.date.min).toordinal(), r.NDG is None, r.NDG or "")
        key = (r.BANCA, r.COD_UO, r.NUM_PARTITA)
        owners[key] = min(owners.get(key, (rank, r.NDG)), (rank, r.NDG), key=lambda x: x[0])
    want = collections.defaultdict(lambda: [set(), 0, Decimal(0)])
    for r in {tuple(r) for r in t.readvc.select(*MEASURE_SOURCE_COLUMNS).collect()}:
        row = dict(zip(MEASURE_SOURCE_COLUMNS, r, strict=True))
        if row["DATA_VA"] is None:
            continue
        slot = (row["DATA_VA"].year - month // 100) * 12 + row["DATA_VA"].month - month % 100
        value = row[SLOT_COLUMNS[slot]] if 0 <= slot < len(SLOT_COLUMNS) else None
        if value is not None:
            key = (row["BANCA"], row["COD_UO"], row["NUM_PARTITA"])
            root = roots.get((row["BANCA"], owners[key][1]), (None, None)) if key in owners else (None, None)
            group = want[(*root, row["COD_DATO"])]
            group[0].add(key)
            group[1] += 1
            group[2] += value
    got = folder.total_measures_by_customer_group(spark, data_dir(scale)).collect()
    assert got and len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (len(a), n, total) for k, (a, n, total) in want.items()}
