"""Prevailing-customer links: chains resolved to their end, and linked groups.

Every customer of a month has at most one link to the customer that prevails
over it, so the links form a functional graph: following links from any node
ends at a node without a usable link or runs into a loop. Chains may be
arbitrarily long, so they are resolved by pointer doubling: each round joins
the node table with itself and doubles the distance every pointer covers,
which takes O(log length) rounds of distributed joins. Lineage is cut with a
reliable checkpoint every round, so a lost executor recomputes one round.

Joins are on the node key; a prevailing customer many nodes point to makes
one key hot on the probe side only, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfix.operators.joins import broadcast_if_bounded
from ledgerfix.sources.workspace import checkpoint_dir


def _node(b: str, n: str) -> Column:
    return F.struct(F.col(b).alias("b"), F.col(n).alias("n"))


def customer_links(customers: DataFrame, month: int) -> DataFrame:
    """(node, link) of every customer of the month.

    The link comes from the customer's row with the latest DATA_INS (on a
    tie, the smallest link). It is (COD_ABI_SNDG_NDG_PREV, COD_NDG_PREVLNT)
    when both are set and differ from the customer itself; a link naming no
    customer of the month is dropped, which makes the customer an end.
    """
    rows = customers.where(F.col("PERIODO_RIF") == F.lit(month)).select(
        _node("BANCA", "NDG").alias("node"),
        "DATA_INS",
        F.when(
            F.col("COD_ABI_SNDG_NDG_PREV").isNotNull() & F.col("COD_NDG_PREVLNT").isNotNull()
            & ~((F.col("COD_ABI_SNDG_NDG_PREV") == F.col("BANCA")) & (F.col("COD_NDG_PREVLNT") == F.col("NDG"))),
            _node("COD_ABI_SNDG_NDG_PREV", "COD_NDG_PREVLNT"),
        ).alias("link"),
    )
    latest = rows.groupBy("node").agg(F.max("DATA_INS").alias("__latest"))
    chosen = (
        rows.join(latest, "node")
        .where((F.col("DATA_INS") == F.col("__latest")) | F.col("__latest").isNull())
        .groupBy("node")
        .agg(F.min("link").alias("link"))
    )
    known = chosen.select(F.col("node").alias("link"), F.lit(True).alias("__known"))
    return chosen.join(known, "link", "left").select(
        "node", F.when(F.col("__known"), F.col("link")).alias("link")
    )


def _pin(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_chains(links: DataFrame) -> DataFrame:
    """(node, root, hops) for every node of a (node, link) table.

    The root is the node a chain ends at; for a chain running into a loop it
    is the smallest node of the loop. hops counts links followed until the
    root is first reached.
    """
    # Phase 1: j = f^(2^k)(v) and m = smallest node among v .. f^(2^k - 1)(v),
    # with ends pointing to themselves. Stops once the image of j no longer
    # shrinks (every j is on a loop) and no loop member's minimum changes.
    state = _pin(links.select("node", F.coalesce("link", "node").alias("j"), F.col("node").alias("m")))
    images = state.select("j").distinct().count()
    while True:
        step = state.alias("a").join(
            state.alias("b"), F.col("a.j") == F.col("b.node"), "inner"
        ).select(
            F.col("a.node").alias("node"),
            F.col("b.j").alias("j"),
            F.least(F.col("a.m"), F.col("b.m")).alias("m"),
            (F.col("a.m") != F.least(F.col("a.m"), F.col("b.m"))).alias("changed"),
        )
        step = _pin(step)
        new_images = step.select("j").distinct().count()
        on_loops = step.select(F.col("j").alias("node")).distinct()
        loop_changes = step.join(on_loops, "node", "left_semi").where("changed").limit(1).count()
        state = step.drop("changed")
        if new_images == images and loop_changes == 0:
            break
        images = new_images
    # Every j now lies on a loop whose m is the loop's smallest node: the root.
    loop_min = state.select(F.col("node").alias("j"), F.col("m").alias("root"))
    roots = _pin(state.join(loop_min, "j").select("node", "root"))

    # Phase 2: cut each loop at its root and measure the depth of every node
    # in the resulting forest by pointer jumping.
    nxt = links.join(roots, "node").select(
        "node", "root",
        F.when(F.col("node") == F.col("root"), F.col("node")).otherwise(F.col("link")).alias("a"),
        F.when(F.col("node") == F.col("root"), F.lit(0)).otherwise(F.lit(1)).alias("d"),
    )
    depth = _pin(nxt)
    while True:
        step = depth.alias("x").join(
            depth.alias("y"), F.col("x.a") == F.col("y.node"), "inner"
        ).select(
            F.col("x.node").alias("node"), F.col("x.root").alias("root"),
            F.col("y.a").alias("a"), (F.col("x.d") + F.col("y.d")).alias("d"),
        )
        depth = _pin(step)
        if depth.where(F.col("a") != F.col("root")).limit(1).count() == 0:
            break
    return depth.select("node", "root", F.col("d").cast("int").alias("hops"))


def resolve_prevailing_customers(customers: DataFrame, month: int) -> DataFrame:
    """Each customer of the month with the customer its chain of links ends at."""
    resolved = resolve_chains(customer_links(customers, month))
    return resolved.select(
        F.col("node.b").alias("BANCA"), F.col("node.n").alias("NDG"),
        F.col("root.b").alias("ROOT_BANCA"), F.col("root.n").alias("ROOT_NDG"), "hops",
    )


def customer_link_groups(customers: DataFrame, month: int) -> DataFrame:
    """Customers grouped by links taken in either direction.

    Each connected part of a graph where every node has at most one link
    holds exactly one end or loop, so the parts are the sets of nodes
    sharing a root; the group is named by its smallest node.
    """
    resolved = resolve_chains(customer_links(customers, month))
    groups = resolved.groupBy("root").agg(
        F.min("node").alias("group"), F.count(F.lit(1)).alias("group_size")
    )
    return resolved.join(groups, "root").select(
        F.col("node.b").alias("BANCA"), F.col("node.n").alias("NDG"),
        F.col("group.b").alias("GROUP_BANCA"), F.col("group.n").alias("GROUP_NDG"),
        F.col("group_size").cast("long").alias("group_size"),
    )


def assign_accounts_to_prevailing_customers(accounts: DataFrame, customers: DataFrame, month: int) -> DataFrame:
    """Every account row of the month with the customer who prevails over its owner.

    Both ROOT columns are null where the owner is null or no customer of the month.
    """
    roots, _ = broadcast_if_bounded(resolve_prevailing_customers(customers, month).drop("hops"))
    return accounts.where(F.col("PERIODO_RIF") == F.lit(month)).select("BANCA", "COD_UO", "NUM_PARTITA", "NDG").join(
        roots, ["BANCA", "NDG"], "left").select("BANCA", "COD_UO", "NUM_PARTITA", "NDG", "ROOT_BANCA", "ROOT_NDG")


def account_owners(accounts: DataFrame, month: int) -> DataFrame:
    """One row for each account of the month, from its latest DATA_INS; on a tie, the smallest owner, null last."""
    latest = F.struct(F.coalesce(-F.unix_date("DATA_INS"), F.lit(2**31 - 1)), F.col("NDG").isNull(), F.col("NDG").alias("NDG"))
    return accounts.where(F.col("PERIODO_RIF") == F.lit(month)).groupBy(
        "BANCA", "COD_UO", "NUM_PARTITA", "PERIODO_RIF").agg(F.min(latest)["NDG"].alias("NDG"))


def total_measures_by_customer_group(values: DataFrame, accounts: DataFrame, customers: DataFrame, month: int) -> DataFrame:
    """Measure values of a month totalled over all accounts of each prevailing customer, by measure code.

    `values` hold (BANCA, COD_UO, NUM_PARTITA, COD_DATO, value). They are added up by
    account before anything is joined. Values of accounts without a row in the month or
    without a prevailing customer are totalled under a null customer, so nothing is lost.
    """
    account = ["BANCA", "COD_UO", "NUM_PARTITA"]
    totals = values.groupBy(*account, "COD_DATO").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    roots = assign_accounts_to_prevailing_customers(account_owners(accounts, month), customers, month).drop("NDG")
    return totals.join(roots, account, "left").groupBy("ROOT_BANCA", "ROOT_NDG", "COD_DATO").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("measures"), F.sum("total").cast("decimal(38,6)").alias("total"))
