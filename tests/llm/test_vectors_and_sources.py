"""Whitening, exact search and source divergence against plain loops over small made-up rows."""

from __future__ import annotations

import collections
import math
import re

import numpy as np

from ledgerfix.llm import divergence, nearest
from ledgerfix.llm.whitening import decompose, fit_whitening, identity_error, usable_vectors, whiten

VECTORS = "vec_id long, embedding array<float>, label int, n string, total long"


def some_vectors(spark, rows=300, size=12):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(rows, size)) * np.linspace(0.1, 1, size)).astype(np.float32).tolist()
    vectors[7] = vectors[8] = vectors[9]
    odd = [None, [], [1.0, None] + [0.0] * (size - 2), [math.nan] * size, [math.inf] * size, [1.0, 2.0]]
    table = [(i, v, 1, "x", 0) for i, v in enumerate([*vectors, *odd])] + [(20, vectors[20], 1, "x", 0), (None, vectors[0], None, None, None)]
    return spark.createDataFrame(table, VECTORS).repartition(5), [*vectors, vectors[20], vectors[0]]


def test_whitening_matches_a_plain_covariance(spark):
    table, vectors = some_vectors(spark)
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int) + 100_000
    covariance = np.cov(x.T.astype(float), bias=True)
    rows = usable_vectors(table)
    model = fit_whitening(rows)
    assert model.n == len(x) and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.values, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-9)
    assert np.allclose(covariance @ model.vectors, model.vectors * model.values, atol=1e-6 * model.trace)
    found = whiten(rows, model)
    got = collections.Counter((r.vec_id, int(r.deviation), *np.round(r.whitened, 6)) for r in found.collect())
    turned = (x - x.mean(axis=0)) @ model.vectors[:, :8] / np.sqrt(model.values[:8])
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ids = [*range(len(vectors) - 2), 20, None]
    assert got == collections.Counter((i, int(d), *np.round(t, 6)) for i, d, t in zip(ids, deviations, turned, strict=True))
    assert identity_error(found, model) < 1e-9


def test_whitening_of_few_and_equal_vectors(spark):
    empty = usable_vectors(spark.createDataFrame([(1, None, 1, "x", 0)], VECTORS))
    assert whiten(empty, fit_whitening(empty)).count() == 0
    same = usable_vectors(spark.createDataFrame([(i, [0.5, 2.0e10], 1, "x", 0) for i in range(3)], VECTORS))
    model = fit_whitening(same)
    assert [(int(r.deviation), r.whitened) for r in whiten(same, model).collect()] == [(0, [0.0, 0.0])] * 3
    assert identity_error(whiten(same, model), model) == 0
    wide = usable_vectors(spark.createDataFrame([(i, [1e9 * i, 1.0], 1, "x", 0) for i in range(3)], VECTORS))
    x = [int(1024 * np.float32(1e9 * i)) + 100_000 for i in range(3)]
    assert sorted(int(r.deviation) for r in whiten(wide, fit_whitening(wide)).collect()) == sorted((3 * v - sum(x)) ** 2 for v in x)


def test_close_eigenvalues_are_told_apart():
    draw = np.random.default_rng(6)
    values = np.concatenate([2 + 1e-9 * np.arange(6), [2.5] * 3, draw.random(15)])
    turn = np.linalg.qr(draw.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn + turn @ (np.eye(24) - turn.T @ turn) / 2
    matrix = (turn * values) @ turn.T
    found, vectors = decompose((matrix + matrix.T) / 2)
    order = np.argsort(-values)
    assert np.allclose(found, values[order], rtol=1e-14)
    alone = [i for i, at in enumerate(order) if values[at] != 2.5]
    assert np.allclose(np.abs((vectors.T @ turn[:, order].astype(float))[alone][:, alone]), np.eye(len(alone)), atol=1e-8)


def test_nearest_rows_match_all_products(spark, monkeypatch):
    for name, value in (("GROUP_ROWS", 7), ("TILE_ROWS", 16), ("TILE_QUERIES", 4), ("FAN", 2)):
        monkeypatch.setattr(nearest, name, value)
    table, _ = some_vectors(spark, rows=900, size=6)
    table = table.where("vec_id is null or vec_id != 20 or total is null").unionByName(spark.createDataFrame(
        [(2000 + i, [300_000.0] * 6, 1, "x", 0) for i in range(40)] + [(3000, [1.0, 1.0], 1, "x", 0)], VECTORS))
    usable = {}
    for r in table.collect():
        if r.vec_id is not None and r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding):
            usable[r.vec_id] = [math.floor(64 * c) for c in r.embedding]
    want = set()
    for q in usable:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    found = nearest.nearest_rows(table, table.where("vec_id % 20 = 0"), 20)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert nearest.nearest_rows(table.limit(0), table.limit(0), 20).count() == 0
    assert nearest.nearest_rows(table.where("vec_id = 40"), table.where("vec_id = 40"), 20).count() == 0


def plain_divergence(rows, min_docs, top):
    """The documented result, term by term."""
    counts, docs, groups = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        docs[lang].update(set(terms))
        for key in ((lang, source), lang):
            counts[key].update(terms)
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        total = lambda key: sum(counts[key][t] for t in kept)
        share = lambda key: {t: 1 + 10**9 * (counts[key][t] + 5) // (total(key) + 5 * len(kept)) for t in kept}
        own, usual = share((lang, source)), share(lang)
        pairs = [(-sum(abs(own[t] - q[t]) for t in kept), other) for x, other in groups if x == lang and other != source for q in [share((x, other))]]
        terms = [(usual[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_divergence_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    draw = np.random.default_rng(7)
    words = [f"{a}{b}" for a in ("Wort", "été", "x", "東京") for b in "abcdefghij"]
    rows = [(" ".join(draw.choice(words, draw.integers(0, 30), p=np.arange(1, 41) / 820)) + f" 12 only{chr(97 + i % 26)}",
             ["de", "fr", None][i % 3], f"s{draw.integers(7)}") for i in range(150)]
    rows += [(None, "de", "s1"), ("", "de", "no text"), ("...", "rare", "s1"), ("few words", "rare", None), ("few", "a\nb", "s1")] + [rows[0]] * 40
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows], "text string, lang string, source string, term string, rank int")
    found = [tuple(r) for r in divergence.source_divergence(docs, min_docs=6, top_terms=9).collect()]
    assert sorted(found) == sorted(plain_divergence(rows, 6, 9))
    assert divergence.source_divergence(docs.limit(0)).count() == 0
