"""Month arithmetic on integer `yyyyMM` months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfix.functions.text import integer_from_text


def previous_month(as_of: dt.date) -> int:
    """The calendar month before `as_of` as int yyyyMM (2026-01-15 gives 202512)."""
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    return year * 100 + month


def previous_month_col(as_of: Column) -> Column:
    """Column form of `previous_month` for per-request dates."""
    return F.date_format(F.add_months(as_of, -1), "yyyyMM").cast("int")


def month_index(month: Column) -> Column:
    """Months since year 0: (x div 100) * 12 + x mod 100."""
    return F.floor(month / 100).cast("int") * 12 + F.pmod(month, F.lit(100))


def accrual_period(operation: Column, reference_month: Column) -> Column:
    """Accrual month of a measure correction.

    A back-dated operation code starts with two underscores; every `__` in it
    becomes `20` and the result is the month (`__2503` gives 202503, `____03`
    gives 202003, `__AB` gives null). Any other code accrues to the
    reference month.
    """
    rewritten = F.replace(operation, F.lit("__"), F.lit("20"))
    return F.when(operation.startswith("__"), integer_from_text(rewritten)).otherwise(reference_month)


def plain_time(moment: dt.datetime) -> Column:
    """A time without zone, as the tables store times; a timestamp literal would shift by the client's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
