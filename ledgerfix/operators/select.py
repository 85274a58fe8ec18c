"""Selecting the source rows a correction file names.

A predicate with one OR branch per key record grows with the file and cannot
be planned well. Here the keys of a file are a table and the selection is a
left semi join: repeated keys never repeat rows, unknown keys yield nothing,
repeated source rows stay repeated. The month is also put on the source as a
literal so the scan prunes to one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.text import integer_from_text
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, fits_broadcast
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION


def select_by_keys(
    source: DataFrame,
    keys: DataFrame,
    key_columns: list[str] | tuple[str, ...],
    month: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Source rows whose key columns equal a key row (text compared exactly).

    `known_rows` is an upper bound of the key count when the caller has one.
    """
    key_columns = list(key_columns)
    if month is not None:
        source = source.where(F.col("PERIODO_RIF") == F.lit(month))
        keys = keys.where(F.col("PERIODO_RIF") == F.lit(month))
    side, _ = broadcast_if_bounded(keys.select(*key_columns), max_rows, known_rows)
    return source.join(side, on=key_columns, how="left_semi").select(*source.columns)


def join_parent_attributes(
    attributes: DataFrame,
    parents: DataFrame,
    parent_key: list[str] | tuple[str, ...],
    predicate: Column | None = None,
    parent_keys_bound: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every attribute of the parents, one row per (attribute, parent row) pair.

    Attributes without a parent are dropped. The value date DATA_VA is the
    parent's. With a predicate, it is evaluated on the joined row, where the
    parent's other columns are visible too.

    When the number of distinct parent keys has a known bound under
    `max_rows` (a file's eligible key count bounds it), the attribute table
    is first cut down by a broadcast semi join on those keys, so the large
    attribute table is never shuffled for one file's parents.
    """
    parent_key = list(parent_key)
    attr_cols = attributes.columns
    keys = parents.select(*parent_key).distinct()
    if parent_keys_bound is not None and fits_broadcast(parent_keys_bound, keys.schema, max_rows):
        attributes = attributes.join(F.broadcast(keys), parent_key, "left_semi")
    if predicate is None:
        side = parents.select(*parent_key, "DATA_VA")
        return attributes.join(side, parent_key, "inner").select(*attr_cols, "DATA_VA")
    extra = [c for c in parents.columns if c not in attr_cols and c not in parent_key and c != "DATA_VA"]
    side = parents.select(*parent_key, "DATA_VA", *extra)
    joined = attributes.join(side, parent_key, "inner").where(predicate)
    return joined.select(*attr_cols, "DATA_VA")


def measure_source_keys(measures: DataFrame) -> DataFrame:
    """Source measure rows with the bank as integer, for matching corrections."""
    return measures.withColumn("__bank", integer_from_text(F.col("BANCA")))


def select_corrected_measures(
    measures: DataFrame, corrections: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Source measure rows matching a correction on all 12 key columns.

    No month condition. Nulls never match, so a null PRODOTTO_COMM matches
    nothing while an empty one matches only an empty value.
    """
    keys = corrections.select(
        F.col("BANCA").alias("__bank"),
        *[F.col(corr).alias(src) for src, corr in MEASURE_KEY_TO_CORRECTION.items() if src != "BANCA"],
    )
    on = ["__bank"] + [c for c in MEASURE_KEY_TO_CORRECTION if c != "BANCA"]
    side, _ = broadcast_if_bounded(keys, max_rows)
    matched = measure_source_keys(measures).join(side, on=on, how="left_semi")
    return matched.select(*measures.columns)


def lookup_by_key(df: DataFrame, key_values: dict[str, object]) -> DataFrame:
    """Rows of one composite key: an AND of equalities, pushed to the scan.

    A null key value matches nothing, as in SQL.
    """
    cond = F.lit(True)
    for column, value in key_values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def filter_reference_period(keys: DataFrame, as_of) -> DataFrame:
    """Decoded keys of the calendar month before `as_of`; other months and
    undecodable months are dropped silently. Not used for measures."""
    from ledgerfix.functions.periods import previous_month

    return keys.where(F.col("PERIODO_RIF") == F.lit(previous_month(as_of)))


def project_entity(df: DataFrame, columns: list[str] | tuple[str, ...], accrual_period: int) -> DataFrame:
    """The entity's output columns plus the constant accrual month num_competenza."""
    return df.select(*columns, F.lit(accrual_period).cast("int").alias("num_competenza"))


def select_corrected_customers(customers: DataFrame, keys: DataFrame, month: int | None = None,
                               known_rows: int | None = None) -> DataFrame:
    """Customer rows whose (BANCA, NDG, PERIODO_RIF) is listed in `keys`."""
    return select_by_keys(customers, keys, ["BANCA", "NDG", "PERIODO_RIF"], month=month, known_rows=known_rows)


def select_corrected_accounts(accounts: DataFrame, keys: DataFrame, month: int | None = None,
                              known_rows: int | None = None) -> DataFrame:
    """Account rows whose (BANCA, COD_UO, NUM_PARTITA, PERIODO_RIF) is listed in `keys`."""
    return select_by_keys(accounts, keys, ["BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF"], month=month,
                          known_rows=known_rows)


def join_customer_attributes(attributes: DataFrame, parents: DataFrame, predicate: Column | None = None,
                             parent_keys_bound: int | None = None) -> DataFrame:
    """Every attribute of the selected customers, with the parent's DATA_VA."""
    return join_parent_attributes(attributes, parents, ["BANCA", "NDG"], predicate, parent_keys_bound)


def join_account_attributes(attributes: DataFrame, parents: DataFrame, predicate: Column | None = None,
                            parent_keys_bound: int | None = None) -> DataFrame:
    """Every attribute of the selected accounts, with the parent's DATA_VA."""
    return join_parent_attributes(attributes, parents, ["BANCA", "COD_UO", "NUM_PARTITA"], predicate,
                                  parent_keys_bound)
