"""Fixed-width fields and strict number parsing of record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfix.specs import AMOUNT_TYPE, Field

# An optional sign then ASCII digits only. `\z` anchors at the very end; `$`
# would also accept a trailing line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits and at most one decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def field_text(record: Column, field: Field) -> Column:
    """Characters pos..pos+len-1 of the record, kept exactly.

    A field cut by the end of the record keeps what is there (empty when
    nothing is left); a null record gives null.
    """
    return F.substring(record, field.pos, field.length)


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def integer_from_text(text: Column) -> Column:
    """The text as int, null unless it is an optional sign then digits."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def amount_from_text(text: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """The text as an exact decimal, null unless it is a plain decimal number."""
    return F.when(is_decimal_text(text), text.try_cast(amount_type))


def decode_field(record: Column, field: Field) -> Column:
    text = field_text(record, field)
    return integer_from_text(text) if field.integer else text
