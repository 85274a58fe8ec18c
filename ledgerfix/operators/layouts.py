"""Which record layout each correction file has.

A file's layout comes from the load requests naming it: REAGDG and REAATN
requests name customer-layout files, READDR and REAATR account-layout files,
READVC measure files. A file named with two layouts is read once per layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from ledgerfix.specs import TABLE_LAYOUT


def layout_of_table(tabella: Column) -> Column:
    expr = None
    for code, layout in TABLE_LAYOUT.items():
        expr = (F.when(tabella == code, F.lit(layout)) if expr is None
                else expr.when(tabella == code, F.lit(layout)))
    return expr


def tables_of_layout(layout: str) -> list[str]:
    return [code for code, lay in TABLE_LAYOUT.items() if lay == layout]


def file_layouts(requests: DataFrame) -> DataFrame:
    """Distinct (idFile, layout) pairs named by the requests."""
    return (
        requests.select("idFile", layout_of_table(F.col("tabella")).alias("layout"))
        .where(F.col("layout").isNotNull())
        .distinct()
    )


def files_of_layout(requests: DataFrame, layout: str) -> DataFrame:
    return (
        requests.where(F.col("tabella").isin(tables_of_layout(layout)))
        .select("idFile")
        .distinct()
    )


def records_of_layout(
    staging: DataFrame, requests: DataFrame, layout: str, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Staging records of every file requested with `layout`, repeats kept."""
    files, _ = broadcast_if_bounded(files_of_layout(requests, layout), max_rows)
    return staging.join(files, "idFile", "left_semi")


def records_with_layouts(
    staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Staging records paired with each layout their file is requested with."""
    layouts, _ = broadcast_if_bounded(file_layouts(requests), max_rows)
    return staging.join(layouts, "idFile", "inner")
