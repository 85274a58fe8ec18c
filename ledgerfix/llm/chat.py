"""Conversations as training texts: windows of whole turns within a budget.

Prefix sums of turn tokens cut a conversation into spans of whole turns. A
window holds a span, and before it the system turn and the last turns of the
span before, as far as the history budget goes. Only assistant texts that a
window shows for the first time are targets, so no target counts twice.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfix.llm.columns import let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256


def escape(text: Column) -> Column:
    """The text without `<|`, with which every control string begins; `unescape` undoes it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def estimated_tokens(text: str) -> Column:
    """A token for four characters and four for the marks of a turn."""
    return F.ceil(F.length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training texts of conversations: conv_id, window (from 0), text, n_repeated and targets.

    `turns` has conv_id, turn, role and text; a null role or text is empty, rows
    are in the order of turn, then role and text, and rows without conv_id are
    one conversation. The first n_repeated turns of a window were in earlier ones.
    targets are (start, end) in code points of text, end exclusive. A span ends
    with the turn that reaches the budget, so a longer turn is never cut.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.select(
        "*", F.row_number().over(order).alias("at"), estimated_tokens("text").alias("tokens"),
        F.sum(estimated_tokens("text")).over(upto).alias("upto"))
    spans = numbered.withColumn("slot", F.floor((F.col("upto") - F.col("tokens")) / budget)).withColumn(
        "span", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("slot")) - 1)
    ends = spans.select(
        "*", F.max("upto").over(Window.partitionBy("conv_id", "span")).alias("span_end"),
        F.max("span").over(Window.partitionBy("conv_id")).alias("last"))
    system = (F.col("at") == 1) & (F.col("role") == "system")
    recent = (F.col("span") < F.col("last")) & (F.col("span_end") - F.col("upto") + F.col("tokens") <= history)
    windows = F.when(system, F.sequence("span", "last")).when(recent, F.array(F.col("span"), F.col("span") + 1)).otherwise(F.array("span"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    pieces = ends.select("conv_id", "at", "span", "role", head.alias("head"), escape(F.col("text")).alias("body"), F.explode(windows).alias("window"))
    before = Window.partitionBy("conv_id", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.concat("head", "body", F.lit(END))
    start = F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)) + F.length("head")
    return pieces.select("conv_id", "window", F.struct(
        "at", piece.alias("piece"), (F.col("span") < F.col("window")).alias("repeated"), (F.col("role") == "assistant").alias("spoken"),
        start.alias("start"), (start + F.length("body")).alias("end")).alias("x")
    ).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("x")).alias("x")).select(
        "conv_id", F.col("window").cast("int").alias("window"), F.array_join("x.piece", "").alias("text"),
        F.size(F.filter("x", lambda x: x["repeated"])).alias("n_repeated"),
        F.transform(F.filter("x", lambda x: x["spoken"] & ~x["repeated"]),
                    lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("targets"))


def read_turns(text: Column) -> Column:
    """The (role, text) of each turn of a formatted text."""
    pieces = F.filter(F.split(text, r"<\|im_start\|>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(x, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, MIDDLE, -1), END, 1)).alias("text")))


def summarize_windows(windows: DataFrame) -> DataFrame:
    """What a conversation's windows hold, read back from their texts, to compare with the source.

    Digests of all turns (role, line feed, text, line feed) and of all text under
    the targets, each in order, with the numbers of turns and characters.
    """
    own = let(read_turns(F.col("text")), lambda t: F.slice(t, F.col("n_repeated") + 1, F.size(t)))
    masked = F.transform("targets", lambda x: unescape(F.substr(F.col("text"), x["start"].cast("int") + 1, (x["end"] - x["start"]).cast("int"))))
    read = windows.select("conv_id", F.struct(
        "window", own.alias("turns"), F.array_join(masked, "").alias("loss"), F.length("text").alias("chars")).alias("x"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("x"))
    turns, loss = F.flatten("x.turns"), F.array_join("x.loss", "")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("x.chars", F.lit(0).cast("long"), lambda a, n: a + n).alias("formatted_chars"), F.size("x").cast("long").alias("n_windows"))
