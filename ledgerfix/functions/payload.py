"""Values of the `KEY=value` payload of measure records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfix.specs import PAYLOAD_CHARS


def key_marker(key: str) -> str:
    return f"{key}="


def has_key(payload: Column, key: str) -> Column:
    """True when the text `KEY=` occurs anywhere (case-sensitive, unanchored)."""
    return payload.contains(key_marker(key))


def payload_value(payload: Column, key: str) -> Column:
    """The longest run of allowed characters right after the first `KEY=`.

    Null when the payload is null or lacks `KEY=`; possibly empty otherwise.
    The match is unanchored, so `SUB_CANALE=X;CANALE=Y` gives `X` for CANALE,
    and any character outside the allowed class ends the value.
    """
    pattern = f"{key_marker(key)}([{PAYLOAD_CHARS[key]}]*)"
    return F.when(has_key(payload, key), F.regexp_extract(payload, pattern, 1))
