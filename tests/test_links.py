"""Prevailing-customer chains against a node-by-node walk, on a built graph
with long chains, loops, links to unknown customers and repeated rows."""

from __future__ import annotations

import datetime as dt
import random

from ledgerfix.operators.links import customer_link_groups, resolve_prevailing_customers

MONTH = 202512
COLS = ("BANCA string, NDG string, PERIODO_RIF int, DATA_INS date, "
        "COD_ABI_SNDG_NDG_PREV string, COD_NDG_PREVLNT string")


def build_graph():
    """Made-up customers: a 40-long chain, a 3-loop with a tail, a 2-loop,
    a self link, an unknown target and a customer whose latest row drops its link."""
    d1, d2 = dt.date(2026, 1, 2), dt.date(2026, 1, 5)
    rows = []

    def node(i):
        return ("00101", f"{i:016d}")

    for i in range(40):
        rows.append((*node(i), MONTH, d1, *node(i + 1)))
    rows.append((*node(40), MONTH, d1, None, None))
    for a, b in ((100, 101), (101, 102), (102, 100), (103, 101), (104, 103)):
        rows.append((*node(a), MONTH, d1, *node(b)))
    rows += [(*node(200), MONTH, d1, *node(201)), (*node(201), MONTH, d1, *node(200))]
    rows.append((*node(300), MONTH, d1, *node(300)))
    rows.append((*node(301), MONTH, d1, "09999", "x"))
    rows += [(*node(302), MONTH, d1, *node(0)), (*node(302), MONTH, d2, None, None)]
    rows.append((*node(303), MONTH, d1, *node(40)))
    rows.append((*node(303), MONTH, d1, *node(40)))
    rows.append((*node(304), MONTH - 1, d1, *node(0)))  # another month: not a node
    rows.append(("00202", f"{0:016d}", MONTH, d1, *node(5)))
    random.Random(3).shuffle(rows)
    return rows


def brute_force(rows):
    latest = {}
    for b, n, m, d, lb, ln in rows:
        if m != MONTH:
            continue
        link = (lb, ln) if lb is not None and ln is not None and (lb, ln) != (b, n) else None
        cur = latest.get((b, n))
        if cur is None or d > cur[0] or (d == cur[0] and link is not None and (cur[1] is None or link < cur[1])):
            latest[(b, n)] = (d, link)
    links = {k: (v[1] if v[1] in latest else None) for k, v in latest.items()}
    out = {}
    for start in links:
        path, seen = [start], {start: 0}
        while links[path[-1]] is not None and links[path[-1]] not in seen:
            seen[links[path[-1]]] = len(path)
            path.append(links[path[-1]])
        nxt = links[path[-1]]
        root = min(path[seen[nxt]:]) if nxt is not None else path[-1]
        out[start] = (root, path.index(root))
    return links, out


def test_chains_match_a_walk(spark):
    rows = build_graph()
    df = spark.createDataFrame(rows, COLS).repartition(5)
    got = {(r.BANCA, r.NDG): ((r.ROOT_BANCA, r.ROOT_NDG), r.hops)
           for r in resolve_prevailing_customers(df, MONTH).collect()}
    _, want = brute_force(rows)
    assert got == want
    assert want[("00101", f"{0:016d}")] == (("00101", f"{40:016d}"), 40)


def test_groups_are_connected_parts(spark):
    rows = build_graph()
    df = spark.createDataFrame(rows, COLS)
    links, _ = brute_force(rows)
    parent = {k: k for k in links}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links.items():
        if b is not None:
            parent[find(a)] = find(b)
    members = {}
    for k in links:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(members[find(k)]), len(members[find(k)])) for k in links}
    got = {(r.BANCA, r.NDG): ((r.GROUP_BANCA, r.GROUP_NDG), r.group_size)
           for r in customer_link_groups(df, MONTH).collect()}
    assert got == want
