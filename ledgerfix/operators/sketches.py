"""Approximate summaries of correction files and measure corrections.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the
Greenwald-Khanna sketch behind `percentile_approx`; both merge partial
sketches map-side, so a hot file or bank never gathers its rows in one task.
Heavy files are found with an exact partially-aggregated count, which is as
cheap as a sketch here because the output has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.decode import decode_keys
from ledgerfix.operators.layouts import records_with_layouts
from ledgerfix.specs import ACCOUNT, CUSTOMER, KEY_LAYOUTS

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keys_per_file(staging: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimated distinct full keys per keys file, all months; 0 when none is valid."""
    recs = records_with_layouts(staging, requests).where(F.col("layout").isin(CUSTOMER, ACCOUNT))
    parts = []
    for layout in (CUSTOMER, ACCOUNT):
        lay = KEY_LAYOUTS[layout]
        keys = decode_keys(recs.where(F.col("layout") == layout), lay)
        complete = keys
        for c in lay.names:
            complete = complete.where(F.col(c).isNotNull())
        # A 64-bit hash of the full key feeds the sketch; collisions are negligible.
        parts.append(complete.select("idFile", F.xxhash64(F.lit(layout), *lay.names).alias("key")))
    keys = parts[0].unionByName(parts[1])
    est = keys.groupBy("idFile").agg(F.approx_count_distinct("key", DISTINCT_RSD).alias("approx_keys"))
    files = recs.select("idFile").distinct().unionByName(
        requests.where(F.col("tabella").isin("REAGDG", "REAATN", "READDR", "REAATR")).select("idFile")
    ).distinct()
    return files.join(est, "idFile", "left").select(
        "idFile", F.coalesce(F.col("approx_keys"), F.lit(0)).cast("long").alias("approx_keys")
    )


def approx_correction_value_quantiles(valid_rows: DataFrame) -> DataFrame:
    """Exact row count and estimated quartiles and 99th percentile of VALORE per bank."""
    qs = F.percentile_approx(F.col("VALORE").cast("double"), [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    out = valid_rows.groupBy("BANCA").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return out.select(
        "BANCA", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])]
    )


def approx_heavy_files(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Files holding at least `share` of all staged records, with their record counts."""
    total = staging.count()
    per_file = staging.groupBy("idFile").agg(F.count(F.lit(1)).alias("est_records"))
    return per_file.where(F.col("est_records") >= F.lit(share * total)).select(
        "idFile", F.col("est_records").cast("long").alias("est_records")
    )


def approx_distinct_corrected_accounts(valid_rows: DataFrame) -> DataFrame:
    """Estimated distinct (COD_UO, NUM_PARTITA) per bank and reference month."""
    return valid_rows.groupBy("BANCA", "PERIODO_RIF").agg(
        F.approx_count_distinct(F.struct("COD_UO", "NUM_PARTITA"), DISTINCT_RSD)
        .cast("long").alias("approx_accounts")
    )
