"""Applying decoded measure corrections to the 36-slot source measure rows.

Slot VALORE_P01 holds the month of the row's value date DATA_VA, VALORE_P02
the month before, and so on back to VALORE_P36. A correction replaces the
slot of its accrual month (PERIODO_COMP) in every source row with its
12-column key; corrections outside the 36 months are not applied. When
several corrections hit one slot, the one from the most recent request wins
(ties: the larger amount). Corrections are reduced per key to at most 36
(slot, value) pairs before the join, so the group per key is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfix.functions.digest import row_digest
from ledgerfix.functions.periods import month_index
from ledgerfix.operators.anomalies import corrected_sources
from ledgerfix.operators.joins import broadcast_if_bounded, semi_join_bounded
from ledgerfix.functions.text import integer_from_text
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION, MEASURE_ROW_COLUMNS, MEASURE_SOURCE_COLUMNS, SLOT_COLUMNS

SLOTS = len(SLOT_COLUMNS)


def slot_of(accrual: str, value_date: str) -> F.Column:
    """1-based slot of an accrual month in a row valued at `value_date`."""
    vd = F.col(value_date)
    row_month = F.year(vd) * 100 + F.month(vd)
    return (month_index(row_month) - month_index(F.col(accrual)) + 1).cast("int")


def corrected_rows(corrections: DataFrame, measures: DataFrame) -> DataFrame:
    """Source rows that at least one correction changes, as stored, with the new amounts by slot number in `__fix`."""
    keys = list(MEASURE_KEY_TO_CORRECTION.values())
    measures = corrected_sources(measures, corrections)
    src = measures.select(
        *MEASURE_SOURCE_COLUMNS, integer_from_text(F.col("BANCA")).alias("__bank"),
        *[F.col(s).alias(f"__{c}") for s, c in MEASURE_KEY_TO_CORRECTION.items() if s != "BANCA"],
    )
    # Value dates present per key bound which slots a correction may reach.
    on = [F.col("BANCA") == F.col("__bank")] + [
        F.col(c) == F.col(f"__{c}") for s, c in MEASURE_KEY_TO_CORRECTION.items() if s != "BANCA"
    ]
    # A month outside 01-12 is no accrual month; the slot arithmetic would carry it into another year.
    real = corrections.where((F.col("PERIODO_COMP") % 100).between(1, 12))
    dated = real.select(*keys, "PERIODO_COMP", "VALORE", "request_id").join(
        src.select("__bank", *[f"__{c}" for c in keys if c != "BANCA"], "DATA_VA").distinct(),
        on, "inner",
    ).select(*keys, "DATA_VA", "VALORE", "request_id",
             slot_of("PERIODO_COMP", "DATA_VA").alias("slot"))
    winners = (
        dated.where(F.col("slot").between(1, SLOTS))
        .groupBy(*keys, "DATA_VA", "slot")
        .agg(F.max_by("VALORE", F.struct("request_id", "VALORE")).alias("value"))
    )
    per_key = winners.groupBy(*keys, "DATA_VA").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("__fix")
    )
    fix_on = [F.col("__bank") == F.col("BANCA_fix")] + [
        F.col(f"__{c}") == F.col(f"{c}_fix") for c in keys if c != "BANCA"
    ] + [F.col("DATA_VA") == F.col("DATA_VA_fix")]
    renamed = per_key.select(*[F.col(c).alias(f"{c}_fix") for c in keys], F.col("DATA_VA").alias("DATA_VA_fix"),
                             "__fix")
    return src.join(renamed, fix_on, "inner").select(*MEASURE_SOURCE_COLUMNS, "__fix")


def apply_measure_corrections(corrections: DataFrame, measures: DataFrame) -> DataFrame:
    """Source rows that at least one correction changes, with corrected slots.

    `corrections` are valid measure rows carrying `request_id`. Adds
    `corrected_slots`, the number of slots replaced in the row.
    """
    slots = [
        F.coalesce(F.try_element_at(F.col("__fix"), F.lit(i + 1)), F.col(c)).alias(c)
        for i, c in enumerate(SLOT_COLUMNS)
    ]
    head = [c for c in MEASURE_SOURCE_COLUMNS if c not in SLOT_COLUMNS and c != "DATA_VA"]
    return corrected_rows(corrections, measures).select(*head, *slots, "DATA_VA", F.size("__fix").alias("corrected_slots"))


def measure_correction_impact(corrections: DataFrame, measures: DataFrame) -> DataFrame:
    """What applying the corrections changes in total, by stored bank and measure code and by month.

    A slot counts when a correction replaces it, even by an equal amount, and once
    for every stored copy of its row. `filled` counts slots that were null, which
    add nothing to `old_total`. The changes add up to the difference between the
    sums of all slots after and before.
    """
    slots = corrected_rows(corrections, measures).select(
        "BANCA", "COD_DATO", "DATA_VA", F.array(*SLOT_COLUMNS).alias("stored"), F.explode("__fix").alias("slot", "new")
    ).where(F.col("new").isNotNull()).select(
        "BANCA", "COD_DATO", F.date_format(F.add_months("DATA_VA", 1 - F.col("slot")), "yyyyMM").cast("int").alias("month"),
        F.get("stored", F.col("slot") - 1).alias("old"), "new")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)")
    return slots.groupBy("BANCA", "COD_DATO", "month").agg(
        F.count("new").alias("slots"), F.count_if(F.col("old").isNull()).alias("filled"),
        total("old").alias("old_total"), total("new").alias("new_total"),
    ).withColumn("change", (F.col("new_total") - F.col("old_total")).cast("decimal(38,6)"))


def conflicting_measure_corrections(corrections: DataFrame) -> DataFrame:
    """Measure values that corrections give different amounts for, with the amount that would be applied.

    `corrections` are valid measure rows carrying `request_id`. They aim at one value
    when they agree in their 12-column key and accrual month; those without an
    accrual month are left out.

    Values with one amount are dropped first, by a hash of the value, so that few whole
    rows are brought together. Values that share a hash are told apart afterwards. Files
    and amounts are counted in groupings of their own: no task holds a row more than once.
    """
    value = [*MEASURE_KEY_TO_CORRECTION.values(), "PERIODO_COMP"]
    hashed = corrections.where(F.col("PERIODO_COMP").isNotNull()).withColumn("hash", F.xxhash64(*value))
    contested = hashed.groupBy("hash").agg(F.min("VALORE").alias("lowest"), F.max("VALORE").alias("highest")).where(
        F.col("lowest") < F.col("highest")).select("hash").checkpoint()
    rows = semi_join_bounded(hashed, contested, ["hash"])
    files = rows.groupBy(*value, "idFile", "request_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("VALORE").alias("lowest"), F.max("VALORE").alias("highest"))
    amounts = rows.select(*value, F.col("VALORE").alias("amount")).distinct()
    last = F.max_by(F.struct("idFile", "highest"), F.struct("request_id", "highest"))
    order = [c for c in MEASURE_ROW_COLUMNS if c in value]
    return files.unionByName(amounts, allowMissingColumns=True).groupBy(*value).agg(
        F.sum("records").alias("records"), F.count("idFile").alias("files"), F.count("amount").alias("amounts"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), last.alias("last"),
    ).where(F.col("amounts") > 1).select(
        *order, "PERIODO_COMP", "records", "files", "amounts", "lowest", "highest",
        F.col("last.idFile").alias("last_file"), F.col("last.highest").alias("last_amount"))


def build_measure_correction_history(corrections: DataFrame, requests: DataFrame) -> DataFrame:
    """Which amount each corrected value had from one load request to the next.

    `corrections` are valid measure rows. Every request sets the values of its file to
    the largest amount given there; a file requested again sets them again. An amount
    holds from request `from_id` until before `to_id` (null: still), so the rows with
    from_id <= X < to_id are the amounts after all requests up to X.
    """
    value = [*MEASURE_KEY_TO_CORRECTION.values(), "PERIODO_COMP"]
    amounts = corrections.where(F.col("PERIODO_COMP").isNotNull() & F.col("VALORE").isNotNull()).groupBy(
        "idFile", *value).agg(F.max("VALORE").alias("VALORE"))
    runs = requests.where(F.col("tabella") == "READVC").select("idFile", F.col("id").alias("from_id")).distinct()
    in_order = Window.partitionBy(*value).orderBy("from_id")
    begins = amounts.join(broadcast_if_bounded(runs)[0], "idFile").withColumn(
        "before", F.lag("VALORE").over(in_order)).where(~F.col("VALORE").eqNullSafe(F.col("before")))
    order = [c for c in MEASURE_ROW_COLUMNS if c in value]
    return begins.select(*order, "PERIODO_COMP", "VALORE", "from_id", F.lead("from_id").over(in_order).alias("to_id"))


def stored_month_values(measures: DataFrame, month: int) -> DataFrame:
    """(BANCA, COD_UO, NUM_PARTITA, COD_DATO, value) that source rows hold for a month, exact copies of a row once."""
    slot = F.get(F.array(*SLOT_COLUMNS), slot_of("month", "DATA_VA") - 1)
    rows = measures.select(*MEASURE_SOURCE_COLUMNS, F.lit(month).alias("month"))
    account = ["BANCA", "COD_UO", "NUM_PARTITA", "COD_DATO"]
    return rows.select(*account, slot.alias("value"), row_digest(MEASURE_SOURCE_COLUMNS).alias("row")).where(
        F.col("value").isNotNull()).distinct().drop("row")
