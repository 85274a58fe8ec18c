"""Guards around plans: the broadcast size check and optional entity
predicates."""

from __future__ import annotations

from ledgerfix.operators.joins import broadcast_if_bounded, estimated_row_bytes, fits_broadcast
from ledgerfix.sources.config import EntityConfig, apply_extra_filter


def test_broadcast_only_within_rows_and_bytes(spark):
    small = spark.createDataFrame([("a", 1)], "k string, v int")
    assert fits_broadcast(10, small.schema)
    assert not fits_broadcast(10, small.schema, max_rows=5)
    width = estimated_row_bytes(small.schema)
    assert not fits_broadcast(1000, small.schema, max_bytes=999 * width)
    big = spark.range(100).selectExpr("cast(id as string) as k", "cast(id as int) as v")
    side, n = broadcast_if_bounded(big, max_rows=10)
    assert n == 100 and side is big  # left to a shuffle join, no hint
    side, _ = broadcast_if_bounded(small, known_rows=1)
    assert "broadcast" in side._jdf.queryExecution().analyzed().toString().lower()


def test_optional_predicates(spark):
    df = spark.createDataFrame([("S001",), ("S005",), (None,)], "COD_STATO_KTO string")
    assert apply_extra_filter(df, None).count() == 3
    assert apply_extra_filter(df, "  ").count() == 3
    assert [r[0] for r in apply_extra_filter(df, "COD_STATO_KTO <> 'S005'").collect()] == ["S001"]
    assert EntityConfig("READDR", None, None, None, None).predicate() is None
    pred = EntityConfig("READDR", None, "COD_STATO_KTO <> 'S005'", 8, "MENSILE").predicate()
    assert df.where(pred).count() == 1
