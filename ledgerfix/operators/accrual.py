"""Accrual month of measure corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.functions.periods import accrual_period


def derive_accrual_period(measures: DataFrame) -> DataFrame:
    """Adds PERIODO_COMP, decoded from back-dated operation codes.

    TIPO_OPERAZIONE itself is left unchanged.
    """
    return measures.withColumn(
        "PERIODO_COMP", accrual_period(F.col("TIPO_OPERAZIONE"), F.col("PERIODO_RIF"))
    )
