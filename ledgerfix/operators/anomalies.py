"""Scoring measure corrections against the account's 36-month history.

The history of a correction is every non-null slot of the source measure
rows with its 12-column key. Only rows that a correction names are unpivoted,
and their slots are reduced to one small row per key before the join with
the corrections. The score is the z-score of the corrected amount against that
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.text import integer_from_text
from ledgerfix.operators.joins import semi_join_bounded
from ledgerfix.specs import MEASURE_KEY_TO_CORRECTION, SLOT_COLUMNS

# |z| above this marks a correction as anomalous.
Z_THRESHOLD = 3.0


def history_stats(measures: DataFrame) -> DataFrame:
    """Per 12-column key (bank as integer): slot count, mean, deviation and range.

    The deviation comes from distances to running means, not from sums of
    squares, so it holds for large amounts that hardly differ.
    """
    keys = list(MEASURE_KEY_TO_CORRECTION.values())
    slots = measures.select(
        integer_from_text(F.col("BANCA")).alias("BANCA"),
        *[F.col(s).alias(c) for s, c in MEASURE_KEY_TO_CORRECTION.items() if s != "BANCA"],
        F.explode(F.array(*SLOT_COLUMNS)).alias("slot"),
    ).where(F.col("slot").isNotNull())
    value = F.col("slot").cast("double")
    return slots.groupBy(*keys).agg(
        F.count("slot").alias("history_n"), F.avg(value).alias("__mean"), F.stddev_samp(value).alias("__std"),
        F.min("slot").alias("__low"), F.max("slot").alias("__high"),
    )


def corrected_sources(measures: DataFrame, corrections: DataFrame) -> DataFrame:
    """Source measure rows whose 12-column key some correction names.

    Only these rows carry history for the corrections, so the source is cut
    down by a semi join before anything is aggregated.
    """
    keys = corrections.select(
        F.col("BANCA").alias("__bank"),
        *[F.col(c).alias(s) for s, c in MEASURE_KEY_TO_CORRECTION.items() if s != "BANCA"],
    ).distinct()
    on = ["__bank"] + [s for s in MEASURE_KEY_TO_CORRECTION if s != "BANCA"]
    src = measures.withColumn("__bank", integer_from_text(F.col("BANCA")))
    return semi_join_bounded(src, keys, on).drop("__bank")


def score_measure_anomalies(valid_rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Each valid correction with its history's mean and deviation and its z-score."""
    keys = list(MEASURE_KEY_TO_CORRECTION.values())
    stats = history_stats(corrected_sources(measures, valid_rows))
    joined = valid_rows.join(stats, keys, "left")
    n = F.coalesce(F.col("history_n"), F.lit(0))
    mean = F.col("__mean")
    # Means leave a rounding rest where all values are equal.
    std = F.when(F.col("__low") == F.col("__high"), F.lit(0.0)).otherwise(F.col("__std"))
    z = (F.col("VALORE").cast("double") - mean) / std
    out = joined.select(
        "idFile", "BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF", "CODICE", "TIPO_OPERAZIONE",
        "VALORE", "PERIODO_COMP",
        n.cast("long").alias("history_n"),
        F.when(n > 0, mean).alias("history_mean"),
        F.when(n > 1, std).alias("history_std"),
        F.when((n > 1) & (std > 0), z).alias("z_score"),
    )
    # Without two history values (or with a flat history) there is no score.
    return out.withColumn("anomalous", F.abs(F.col("z_score")) > F.lit(Z_THRESHOLD))
