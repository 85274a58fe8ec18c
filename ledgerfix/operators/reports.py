"""Reports on correction files and sources that explain what a load will do.

They reconcile keys files against the masters, find stale, repeated and
unknown keys, total and age measure corrections, find orphan attributes and
expose how records spread over banks. All are grouped aggregations with
partial (map-side) combining, and joins against the masters are on full keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.periods import month_index, previous_month_col
from ledgerfix.functions.text import integer_from_text
from ledgerfix.operators.decode import decode_keys
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, semi_join_bounded
from ledgerfix.operators.layouts import records_of_layout, records_with_layouts
from ledgerfix.sources.config import apply_extra_filter
from ledgerfix.specs import ACCOUNTS, CUSTOMER, CUSTOMERS, ENTITIES, KEY_LAYOUTS, Entity


def file_reference_months(requests: DataFrame, tabella: str) -> DataFrame:
    """(idFile, ref): the month before the date of the smallest-id request naming
    the file for `tabella`."""
    first = (
        requests.where(F.col("tabella") == tabella)
        .groupBy("idFile")
        .agg(F.min_by("ts_richiesta", "id").alias("ts"))
    )
    return first.select("idFile", previous_month_col(F.to_date("ts")).alias("ref"))


def z(c: str) -> Column:
    """A count column, zero where the file had nothing to count."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _keys_with_ref(staging: DataFrame, requests: DataFrame, entity: Entity, max_rows: int) -> DataFrame:
    refs, _ = broadcast_if_bounded(file_reference_months(requests, entity.code), max_rows)
    recs = staging.join(refs, "idFile", "inner")
    return decode_keys(recs, KEY_LAYOUTS[entity.layout], keep=("idFile", "ref", "RecInput"))


def _named_rows(source: DataFrame, keys: DataFrame, key: list[str], max_rows: int) -> DataFrame:
    """The key columns of the source rows that `keys` names, repeats kept.

    The scan is limited to the span of months in `keys`, and rows that no key
    names are dropped before anything groups or joins what remains.
    """
    n, first, last = keys.agg(F.count(F.lit(1)), F.min("PERIODO_RIF"), F.max("PERIODO_RIF")).first()
    months = source.where(F.col("PERIODO_RIF").between(F.lit(first), F.lit(last)))
    return semi_join_bounded(months.select(*key), keys, key, max_rows, known_rows=n)


def correction_key_reconciliation(
    staging: DataFrame, requests: DataFrame, customers: DataFrame, accounts: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per customer or account file: stale, repeated, unknown and matched records."""
    parts = []
    for entity, source in ((CUSTOMERS, customers), (ACCOUNTS, accounts)):
        key = list(entity.key)
        keys = _keys_with_ref(staging, requests, entity, max_rows)
        month = F.col("PERIODO_RIF")
        profile = keys.groupBy("idFile").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("RecInput").isNull() | month.isNull()).alias("malformed"),
            F.count_if(month.isNotNull() & (month != F.col("ref"))).alias("stale"),
            F.count_if(month == F.col("ref")).alias("eligible"),
        )
        eligible = keys.where(month == F.col("ref")).select("idFile", *key).distinct().checkpoint()
        src_rows = _named_rows(source, eligible, key, max_rows).groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"))
        per_key = eligible.join(src_rows, key, "left")
        per_file = per_key.groupBy("idFile").agg(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("__rows").isNull()).alias("unknown_keys"),
            F.sum("__rows").alias("matched_rows"),
        )
        files = requests.where(F.col("tabella") == entity.code).select("idFile").distinct()
        out = files.join(profile, "idFile", "left").join(per_file, "idFile", "left")
        parts.append(out.select(
            "idFile", F.lit(entity.code).alias("tabella"),
            z("records").alias("records"), z("malformed").alias("malformed"),
            z("stale").alias("stale"), z("eligible").alias("eligible"),
            z("distinct_keys").alias("distinct_keys"),
            (z("eligible") - z("distinct_keys")).alias("repeated"),
            z("unknown_keys").alias("unknown_keys"), z("matched_rows").alias("matched_rows"),
        ))
    return parts[0].unionByName(parts[1])


def unmatched_correction_keys(
    staging: DataFrame, requests: DataFrame, customers: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Last-month customer keys of REAGDG files that match no customer row."""
    key = list(CUSTOMERS.key)
    keys = _keys_with_ref(staging, requests, CUSTOMERS, max_rows)
    eligible = keys.where(F.col("PERIODO_RIF") == F.col("ref"))
    counted = eligible.groupBy("idFile", *key).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # Copies of a key are reduced map-side, so a hot key never builds a large hash side.
    known = _named_rows(customers, counted, key, max_rows).distinct()
    return counted.join(known, key, "left_anti").select("idFile", *key, "n")


def stale_correction_records(
    staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per keys file and month other than the corrected one: records and months off."""
    parts = []
    for entity in (CUSTOMERS, ACCOUNTS):
        keys = _keys_with_ref(staging, requests, entity, max_rows)
        stale = keys.where(F.col("PERIODO_RIF").isNotNull() & (F.col("PERIODO_RIF") != F.col("ref")))
        parts.append(
            stale.groupBy("idFile", "PERIODO_RIF", "ref")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                "idFile", F.lit(entity.code).alias("tabella"), "PERIODO_RIF", "n",
                (month_index(F.col("PERIODO_RIF")) - month_index(F.col("ref"))).cast("int").alias("months_off"),
            )
        )
    return parts[0].unionByName(parts[1])


def repeated_customer_keys(
    staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Customer keys listed by two or more records of the same file."""
    key = list(CUSTOMERS.key)
    keys = decode_keys(records_of_layout(staging, requests, CUSTOMER, max_rows), KEY_LAYOUTS[CUSTOMER])
    full = keys.where(F.col("BANCA").isNotNull() & F.col("NDG").isNotNull() & F.col("PERIODO_RIF").isNotNull())
    return full.groupBy("idFile", *key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def _exact_sum(c: str) -> Column:
    return F.sum(F.col(c)).cast("decimal(38,6)")


def _totals_of_passing_files(checked_rows: DataFrame, by: list[str]) -> DataFrame:
    """(by, n, total) of the measure rows of files without a malformed record.

    Rows are summed by file in one pass over the records; files that fail are
    then dropped from the sums, which are few.
    """
    sums = checked_rows.groupBy("idFile", *by).agg(
        F.count(F.lit(1)).alias("n"), _exact_sum("VALORE").alias("total"), F.max("malformed").alias("malformed")
    ).checkpoint()
    failing = sums.where("malformed").select("idFile").distinct()
    return sums.join(failing, "idFile", "left_anti").groupBy(*by).agg(
        F.sum("n").cast("long").alias("n"), _exact_sum("total").alias("total"))


def measure_correction_totals(checked_rows: DataFrame) -> DataFrame:
    """Rows and exact total of valid measure corrections by bank, accrual month and code."""
    return _totals_of_passing_files(checked_rows, ["BANCA", "PERIODO_COMP", "CODICE"])


def backdated_measure_corrections(checked_rows: DataFrame) -> DataFrame:
    """How far back valid corrections accrue, by reference month and months of lag."""
    lag = (month_index(F.col("PERIODO_RIF")) - month_index(F.col("PERIODO_COMP"))).cast("int")
    # Rows that aren't backdated still tell whether their file fails.
    back = F.coalesce(F.col("PERIODO_COMP") < F.col("PERIODO_RIF"), F.lit(False))
    rows = checked_rows.withColumn("months_back", F.when(back, lag))
    return _totals_of_passing_files(rows, ["PERIODO_RIF", "months_back"]).where("months_back is not null")


def orphan_attributes(attributes: DataFrame, parents: DataFrame, parent_key: list[str]) -> DataFrame:
    """Attribute rows whose parent exists in no month of the parent source."""
    # A parent appears once per month and copy; one row per key is enough.
    parent_keys = parents.select(*parent_key).distinct()
    return attributes.join(parent_keys, parent_key, "left_anti").select(*attributes.columns)


def orphan_customer_attributes(attributes: DataFrame, customers: DataFrame) -> DataFrame:
    return orphan_attributes(attributes, customers, list(ENTITIES["REAATN"].parent_key))


def orphan_account_attributes(attributes: DataFrame, accounts: DataFrame) -> DataFrame:
    return orphan_attributes(attributes, accounts, list(ENTITIES["REAATR"].parent_key))


def unknown_measure_accounts(
    valid_rows: DataFrame, accounts: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Valid measure corrections whose account has no row in the accounts of its month."""
    key = ["BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF"]
    named = valid_rows.groupBy("idFile", *key).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    numbered = accounts.withColumn("BANCA", integer_from_text(F.col("BANCA")))
    return named.join(_named_rows(numbered, named, key, max_rows).distinct(), key, "left_anti").select("idFile", *key, "n")


def customer_correction_history(
    staging: DataFrame, ok_requests: DataFrame, customers: DataFrame,
    predicate: Column | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per corrected customer: loads selecting it, first and last month, last file.

    `ok_requests` are the REAGDG requests (id, idFile, ref) whose load is OK.
    """
    key = list(CUSTOMERS.key)
    reqs, _ = broadcast_if_bounded(ok_requests.select("id", "idFile", "ref"), max_rows)
    recs = staging.join(reqs, "idFile", "inner")
    keys = (
        decode_keys(recs, KEY_LAYOUTS[CUSTOMER], keep=("id", "idFile", "ref"))
        .where(F.col("PERIODO_RIF") == F.col("ref"))
        .select("id", "idFile", *key)
        .distinct()
        .checkpoint()
    )
    # Copies of a customer row change none of the results: keep one per key.
    source = apply_extra_filter(customers, predicate)
    selected = _named_rows(source, keys, key, max_rows).distinct().join(keys, key, "inner")
    return selected.groupBy("BANCA", "NDG").agg(
        F.count_distinct("id").alias("loads"),
        F.min("PERIODO_RIF").alias("first_month"),
        F.max("PERIODO_RIF").alias("last_month"),
        F.max_by("idFile", "id").alias("last_file"),
    )


def correction_volume_by_bank(
    staging: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Records and files per layout and bank text, to expose skew before loading."""
    recs = records_with_layouts(staging, requests, max_rows)
    banks = recs.select("layout", "idFile", F.substring("RecInput", 3, 5).alias("BANCA"))
    per_file = banks.groupBy("layout", "BANCA", "idFile").agg(F.count(F.lit(1)).alias("records"))
    return per_file.groupBy("layout", "BANCA").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("files")
    )


def repeated_customer_rows(customers: DataFrame) -> DataFrame:
    """Customer keys stored more than once in a month of the customer source.

    A correction re-extracts every stored copy, so these keys load more than
    one row. Per (BANCA, NDG, PERIODO_RIF): rows, exact copies (rows beyond
    the distinct ones), distinct load dates and the latest load date.
    """
    key = list(CUSTOMERS.key)
    # Whole rows are compared only for keys that repeat, which are few.
    repeated = customers.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").checkpoint()
    per_row = semi_join_bounded(customers, repeated, key).groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*key)
        .agg(
            F.sum("__n").cast("long").alias("rows"),
            (F.sum("__n") - F.count(F.lit(1))).cast("long").alias("exact_copies"),
            F.count_distinct("DATA_INS").alias("load_dates"),
            F.max("DATA_INS").alias("last_load"),
        )
        .where(F.col("rows") > 1)
    )


def registry_duplicate_keys(registry: DataFrame) -> DataFrame:
    """Load registry keys stored more than once, with their smallest and largest trigger ids."""
    from ledgerfix.operators.registry import REGISTRY_KEY

    return (
        registry.groupBy(*REGISTRY_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.min("semaforo_id").alias("min_semaforo_id"),
             F.max("semaforo_id").alias("max_semaforo_id"))
        .where(F.col("n") > 1)
    )


def conflicting_customer_attributes(attributes: DataFrame) -> DataFrame:
    """Customer attribute codes stored with more than one value for one customer.

    Loading such a customer's attributes writes every value; the report
    lists (BANCA, NDG, COD_ATTRIBUTO) with their rows and distinct values
    (null counts as a value).
    """
    key = ["BANCA", "NDG", "COD_ATTRIBUTO"]
    per_value = attributes.groupBy(*key, "VALORE_ATTRIBUTO").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_value.groupBy(*key)
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("values"))
        .where(F.col("values") > 1)
    )


def accounts_without_owner(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Account rows whose owner is null or has no customer row in the same bank and month."""
    owners = customers.select("BANCA", "NDG", "PERIODO_RIF")
    missing = accounts.join(owners, ["BANCA", "NDG", "PERIODO_RIF"], "left_anti")
    return missing.select(
        "BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF", "NDG",
        F.when(F.col("NDG").isNull(), F.lit("no owner")).otherwise(F.lit("owner not found")).alias("problem"),
    )


def measure_history_gaps(measures: DataFrame) -> DataFrame:
    """Measure rows with a null slot between two filled ones.

    Trailing slots are null for short histories; a null before the last
    filled slot is a gap. Reports the row key, the filled slots, the last
    filled slot and the gaps. Computed per row with column expressions.
    """
    from functools import reduce

    from ledgerfix.specs import MEASURE_KEY_COLUMNS, SLOT_COLUMNS

    filled = [F.col(c).isNotNull() for c in SLOT_COLUMNS]
    last = reduce(lambda acc, i: F.when(filled[i], F.lit(i + 1)).otherwise(acc),
                  range(len(SLOT_COLUMNS)), F.lit(0))
    n_filled = reduce(lambda a, b: a + b, [f.cast("int") for f in filled])
    out = measures.select(
        *MEASURE_KEY_COLUMNS, "DATA_VA",
        n_filled.alias("filled_slots"), last.alias("last_filled_slot"),
    )
    return out.withColumn("gaps", F.col("last_filled_slot") - F.col("filled_slots")).where(F.col("gaps") > 0)
