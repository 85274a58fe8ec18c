"""Corrections whose input sits at the edge: flat histories, impossible months, odd file ids, other time zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerfix.functions.periods import plain_time
from ledgerfix.operators.anomalies import history_stats
from ledgerfix.sources.targets import read_file_partition, write_file_partition, write_partitions
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION, SLOT_COLUMNS


def test_flat_history_is_known_as_flat(spark):
    row = {k: "1" for k in MEASURE_KEY_TO_CORRECTION} | {c: 100.10 for c in SLOT_COLUMNS}
    got = history_stats(spark.createDataFrame([row])).first()
    assert got["__low"] == got["__high"] and got["history_n"] == len(SLOT_COLUMNS)


def test_odd_file_ids_share_one_partition_and_failures_keep_rows(spark, scratch):
    target = os.path.join(scratch, "target")
    schema = "v int, COD_ID_FILE_RETT string"
    write_partitions(spark.createDataFrame([(1, "a=b/c"), (2, "other")], schema), target)
    write_file_partition(spark.createDataFrame([(3, "a=b/c")], schema), target, "a=b/c")
    shape = spark.createDataFrame([], schema).schema
    rows = lambda name: [r.v for r in read_file_partition(spark, target, name, shape).collect()]
    assert rows("a=b/c") == [3] and rows("other") == [2]
    broken = spark.createDataFrame([(4, "a=b/c")], schema).withColumn("v", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        write_file_partition(broken, target, "a=b/c")
    assert rows("a=b/c") == [3]
    write_file_partition(spark.createDataFrame([], schema), target, "a=b/c")
    assert rows("a=b/c") == [] and rows("other") == [2]


def test_plain_time_ignores_the_time_zone(spark):
    at = dt.datetime(2025, 12, 4, 5, 30)
    assert spark.range(1).select(plain_time(at)).first()[0] == at
