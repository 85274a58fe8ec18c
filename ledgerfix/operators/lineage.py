"""Lineage columns tying corrected rows to their file and process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_lineage(df: DataFrame, file_id: str, process_id: str) -> DataFrame:
    """Adds COD_ID_UTENTE_RETT (always a null string), COD_ID_FILE_RETT and ID_PROCESSO."""
    return df.select(
        "*",
        F.lit(None).cast("string").alias("COD_ID_UTENTE_RETT"),
        F.lit(file_id).cast("string").alias("COD_ID_FILE_RETT"),
        F.lit(process_id).cast("string").alias("ID_PROCESSO"),
    )
