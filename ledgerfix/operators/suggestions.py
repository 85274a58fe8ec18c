"""Existing accounts for correction keys that match none.

A mistyped or moved account agrees with its key in all but one column. Other
banks and branches are found by joining on the remaining columns. Account
numbers one character apart are found through what is left of them without
one character, or without a short piece if they are equally long: two numbers
meet only if they share such a rest, so a branch's numbers are never compared
pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.decode import decode_keys
from ledgerfix.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, semi_join_bounded
from ledgerfix.specs import ACCOUNT, ACCOUNTS, KEY_LAYOUTS

KEY = list(ACCOUNTS.key)
NUMBER = "NUM_PARTITA"
PLACE = [c for c in KEY if c != NUMBER]
# Characters left out at a time of equally long numbers. Longer pieces make fewer rows, but more numbers meet in vain.
PIECE = 3


def unknown_account_keys(
    staging: DataFrame, requests: DataFrame, accounts: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Distinct keys of requested account files, of any month, that no account has."""
    files, _ = broadcast_if_bounded(
        requests.where(F.col("tabella") == ACCOUNTS.code).select("idFile").distinct(), max_rows)
    keys = decode_keys(staging.join(files, "idFile", "left_semi"), KEY_LAYOUTS[ACCOUNT], keep=()).select(*KEY)
    # Named and stored keys meet in one grouping, which needs no side small enough to broadcast.
    named = keys.where(F.col("PERIODO_RIF").isNotNull()).withColumn("stored", F.lit(False))
    return named.unionByName(accounts.select(*KEY, F.lit(True).alias("stored"))).groupBy(*KEY).agg(
        F.max("stored").alias("stored")).where(~F.col("stored")).drop("stored")


def _rests(number: str, width: int = 1) -> Column:
    """(place, rest) for every `width` characters of a number left out; null for an empty one."""
    text, size = F.col(number), F.length(number)
    return F.when(size > 0, F.transform(F.sequence(F.lit(1), size, F.lit(width)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + width, size)).alias("rest"))))


def _forms(number: str, longer: Column, equal: Column) -> Column:
    """What two numbers one character apart have in common.

    Of equally long numbers, the rest around the piece in which they differ; otherwise
    the shorter number, which is a rest of the longer one at whatever place.
    """
    anywhere = F.transform(F.array_distinct(_rests(number)["rest"]), lambda r: F.struct(F.lit(0).alias("place"), r.alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col(number).alias("rest")))
    return F.when(equal, _rests(number, PIECE)).when(longer, anywhere).otherwise(whole)


def numbers_one_edit_away(unknown: DataFrame, accounts: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Accounts in a key's bank, branch and month whose number has one character more, less or replaced."""
    grown = F.col("grown")  # how much longer the account's number is than the key's
    keys = unknown.select(*KEY, F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("grown")).withColumn(
        "size", F.length(NUMBER) + grown)
    found = accounts.select(*KEY, F.length(NUMBER).alias("size"))
    keys = semi_join_bounded(keys, found.select("size").distinct(), ["size"], max_rows)
    sizes = keys.select(*PLACE, "grown", "size").distinct()
    found = semi_join_bounded(found, sizes, [*PLACE, "size"], max_rows).distinct()
    found = found.join(sizes, [*PLACE, "size"]).select(
        *PLACE, "grown", F.col(NUMBER).alias("FOUND"), F.inline(_forms(NUMBER, grown == 1, grown == 0)))
    wanted = keys.select(*KEY, "grown", F.inline(_forms(NUMBER, grown == -1, grown == 0)))
    return wanted.join(found, [*PLACE, "grown", "place", "rest"]).where(
        F.levenshtein(NUMBER, "FOUND", 1) == 1).select(*KEY, "FOUND")


def suggest_account_keys(
    staging: DataFrame, requests: DataFrame, accounts: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every unknown key with each account of its month that differs from it in one column only.

    Any other bank or branch will do; an account number must be one character away.
    """
    unknown = unknown_account_keys(staging, requests, accounts, max_rows).checkpoint()
    first, last = unknown.agg(F.min("PERIODO_RIF"), F.max("PERIODO_RIF")).first()
    stored = accounts.where(F.col("PERIODO_RIF").between(F.lit(first), F.lit(last))).select(*KEY)
    parts = [("number", NUMBER, numbers_one_edit_away(unknown, stored, max_rows))]
    for differs, column in (("bank", "BANCA"), ("branch", "COD_UO")):
        same = [c for c in KEY if c != column]
        found = semi_join_bounded(stored, unknown, same, max_rows).distinct().withColumnRenamed(column, "FOUND")
        parts.append((differs, column, unknown.join(found, same).where(F.col("FOUND") != F.col(column))))
    suggestions = [
        pairs.select(*KEY, *(F.col("FOUND" if c == column else c).alias(f"FOUND_{c}") for c in KEY if c != "PERIODO_RIF"),
                     F.lit(differs).alias("differs"))
        for differs, column, pairs in parts]
    return suggestions[0].unionByName(suggestions[1]).unionByName(suggestions[2])
