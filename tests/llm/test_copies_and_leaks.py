"""Near copies, benchmark leaks and near vectors against plain loops over small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerfix.llm import blocks
from ledgerfix.llm.components import connect
from ledgerfix.llm.leaks import clean_documents, find_leaks
from ledgerfix.llm.near_copies import distinct_documents, near_copy_groups
from ledgerfix.llm.near_vectors import near_vector_groups, nearest_point

DOCS = "doc_id long, text string, key string, block int"


def reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(words, count, draw):
    out = list(words)
    for i in draw.sample(range(len(out)), count):
        out[i] = f"w{draw.randrange(10**6)}"
    return out


def test_near_copies_match_all_pairs(spark):
    draw, rows = random.Random(1), []
    for group in range(6):
        base = [f"g{group}x{draw.randrange(40)}" for _ in range(draw.choice([6, 30, 200]))]
        rows += [" ".join(edited(base, n % 4, draw)) for n in range(12)]
    rows += [None, "", " \n", "one", "One ", "one two three four", "ONE  two three\tfour", "é È", "long " * 30_000]
    rows = [(i, t, "k", 1) for i, t in enumerate(rows)] + [(None, "one", "k", 1)]
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        if i is not None:
            sets[i] = {tuple(w[j: j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = reachable(sets, links)
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in near_copy_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items() if i is not None} == {i: (len(sets[i]), root[i]) for i in sets}
    assert got[None].kept and got[None].component_id is None
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))


def test_different_texts_under_one_id_stay(spark):
    text = {x: " ".join(f"{x}{i}" for i in range(60)) for x in "abcd"}
    near = text["a"] + " more"
    rows = [(1, text["a"]), (5, near), (5, text["b"]), (5, text["b"]), (5, text["c"]), (7, text["c"]), (8, text["d"]), (8, text["d"]),
            (9, None), (None, text["d"]), (None, text["d"])]
    for top in (9, 2**63 - 1):
        docs = spark.createDataFrame([(top if i == 9 else i, t, "k", 1) for i, t in rows], DOCS)
        kept = [(r.doc_id, r.text) for r in distinct_documents(docs).collect()]
        assert sorted(t[0] for _, t in kept if t) == ["a", "b", "c", "d", "d", "d"]
        assert (1, text["a"]) in kept and (5, text["b"]) in kept and (8, text["d"]) in kept and (top, None) in kept
    same = spark.createDataFrame([(3, text["a"], "k", 1)] * 3, DOCS)
    assert distinct_documents(same).count() == 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 5)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_leaks_match_every_span(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(50)] + ["été", "X1"]
    items = [(i, " ".join(draw.choices(words, k=n))) for i, n in enumerate([30, 12, 10, 3, 1])] + [(7, None), (8, "..."), (None, "w1 w2 w3 w4")]
    docs = [(0, None), (1, ""), (2, "no leak here at all")]
    for n in range(40):
        source = items[n % 5][1].split()
        cut = source[draw.randrange(max(1, len(source) - 9)):][: draw.choice([9, 10, 14])]
        docs.append((10 + n, ", ".join(draw.choices(words, k=20) + cut + draw.choices(words, k=5)).upper()))
    docs.append(docs[-1])
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in docs:
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            w = split(passage)
            n = min(10, len(w))
            for a in range(len(w) - n + 1) if w else ():
                for b in range(len(own) - n + 1):
                    if own[b: b + n] == w[a: a + n]:
                        hit.update(range(b, b + n))
                        found |= {str(item)} if item is not None else set()
        want.append((i, len(own), len(hit), tuple(sorted(found))))
    docs = spark.createDataFrame([(*d, "k", 1) for d in docs], DOCS)
    items = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in find_leaks(docs, items).collect()]
    assert sorted(got) == sorted(want)
    assert sorted(r.doc_id for r in clean_documents(docs, items).collect()) == sorted(i for i, _, hit, _ in want if not hit)
    assert clean_documents(docs, items.limit(0)).count() == docs.count()


def test_near_vectors_match_all_pairs(spark):
    draw, rows = np.random.default_rng(3), []
    for _ in range(12):
        base = draw.normal(size=16)
        rows += [(base + draw.normal(size=16) * s).tolist() for s in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    rows = [(i, v, i % 2, "x") for i, v in enumerate(rows)]
    rows += [(900, None, 1, "x"), (901, [0.0] * 16, 1, "x"), (902, [1.0, None], 1, "x"), (903, [float("nan")] * 16, 1, "x"),
             (904, rows[0][1], None, "x"), (905, [], 1, "x"), (906, [1.0, 2.0], 1, "x"), (None, rows[0][1], 0, "x")]
    good = [r for r in rows[:72]]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a[0], b[0]) for a in good for b in good if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
    root = reachable([r[0] for r in rows if r[0] is not None], links)
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, same string")).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items() if i is not None} == {
        i: (sum(i in pair for pair in links), root[i]) for i in root}
    assert got[None].n_links == 0 and got[None].kept


def test_links_of_a_large_group_of_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PART_ROWS", 300)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=16) + draw.normal(size=(2500, 16)) * np.linspace(0.02, 0.2, 2500)[:, None]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, near_vector_groups(rows).select("vec_id", "n_links", "component_id").collect()))
    counts = linked.sum(axis=1) - 1
    # Lattice cells may miss a few links, but none is counted twice or made up.
    assert all(n <= counts[i] for i, n, _ in found) and sum(n for _, n, _ in found) > 0.99 * counts.sum()
    assert all(root == (0 if n else i) for i, n, root in found)


def test_lattice_points_are_nearest():
    rows = np.random.default_rng(4).normal(size=(200, 8))
    points = nearest_point(rows)
    assert (np.abs(2 * points - np.round(2 * points)) < 1e-9).all() and (points.sum(axis=1) % 2 == 0).all()
    assert (np.linalg.norm(rows - points, axis=1) <= 1 + 1e-9).all()  # no place is farther from the lattice


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_copy_groups(docs).count() == 0
    assert find_leaks(docs, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert docs.select(F.lit(1)).count() == 0
