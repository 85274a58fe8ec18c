"""Per-entity configuration held in the `config_tables` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntityConfig:
    code: str
    target: str | None
    additional_where: str | None
    num_partitions: int | None
    frequency: str | None

    def predicate(self) -> Column | None:
        """The configured SQL predicate as a column, or None when there is none."""
        if self.additional_where is None or not self.additional_where.strip():
            return None
        return F.expr(self.additional_where)


def load_entity_configs(config_tables: DataFrame) -> dict[str, EntityConfig]:
    """Reads the entity configuration into a dict keyed by request table code.

    The table holds one row per entity, so collecting it is bounded by the
    number of entities, not by the data.
    """
    rows = config_tables.select(
        "nome_tabella", "tabella_target", "additional_where", "num_partitions", "frequenza"
    ).collect()
    return {
        r["nome_tabella"]: EntityConfig(
            r["nome_tabella"], r["tabella_target"], r["additional_where"],
            r["num_partitions"], r["frequenza"],
        )
        for r in rows
    }


def apply_extra_filter(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Keeps rows where the optional predicate is true; None keeps every row.

    Rows where the predicate is false or unknown (because of nulls) are
    dropped, as a SQL WHERE does.
    """
    if predicate is None:
        return df
    if isinstance(predicate, str):
        if not predicate.strip():
            return df
        predicate = F.expr(predicate)
    return df.where(predicate)
