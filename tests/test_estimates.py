"""Approximate summaries, samples and the rating model against exact answers."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from ledgerfix.operators.decode import decode_keys
from ledgerfix.operators.layouts import records_of_layout
from ledgerfix.operators.measures import valid_measure_rows
from ledgerfix.operators.rating import impute_rating_class
from ledgerfix.operators.sampling import sample_records_for_review
from ledgerfix.operators.sketches import (
    approx_correction_value_quantiles, approx_distinct_corrected_accounts, approx_distinct_keys_per_file,
)
from ledgerfix.sources.tables import Tables
from ledgerfix.specs import CUSTOMER_KEY
from tests.conftest import data_dir


def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_distinct_keys_per_file_within_five_percent(spark):
    t = tables(spark)
    got = {r.idFile: r.approx_keys for r in approx_distinct_keys_per_file(t.reaex6, t.semaforo).collect()}
    keys = decode_keys(records_of_layout(t.reaex6, t.semaforo, "customer"), CUSTOMER_KEY).dropna()
    exact = {r.idFile: r.n for r in keys.groupBy("idFile").agg(F.count_distinct("BANCA", "NDG", "PERIODO_RIF").alias("n")).collect()}
    assert exact
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n


def test_value_quantiles_are_values_of_the_right_rank(spark):
    t = tables(spark)
    valid = valid_measure_rows(t.reaex6, t.semaforo)
    per_bank = collections.defaultdict(list)
    for r in valid.select("BANCA", "VALORE").collect():
        per_bank[r.BANCA].append(float(r.VALORE))
    for r in approx_correction_value_quantiles(valid).collect():
        values = sorted(per_bank[r.BANCA])
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_accounts_within_five_percent(spark):
    t = tables(spark)
    valid = valid_measure_rows(t.reaex6, t.semaforo)
    exact = {(r.BANCA, r.PERIODO_RIF): r.n for r in valid.groupBy("BANCA", "PERIODO_RIF")
             .agg(F.count_distinct("COD_UO", "NUM_PARTITA").alias("n")).collect()}
    got = approx_distinct_corrected_accounts(valid).collect()
    ok = sum(abs(r.approx_accounts - exact[(r.BANCA, r.PERIODO_RIF)]) <= 0.05 * exact[(r.BANCA, r.PERIODO_RIF)]
             for r in got)
    assert len(got) == len(exact) and ok >= 0.95 * len(got)


def test_sample_sizes_and_membership(spark):
    t = tables(spark)
    staging = t.reaex6
    sizes = {r.idFile: r.n for r in staging.groupBy("idFile").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = sample_records_for_review(staging, seed=11).collect()
    drawn = collections.Counter(r.idFile for r in sample)
    assert drawn == {f: max(1, math.ceil(n / 100)) for f, n in sizes.items()}
    population = collections.Counter(tuple(r) for r in staging.collect())
    taken = collections.Counter(tuple(r) for r in sample)
    assert all(taken[k] <= population[k] for k in taken)
    other = collections.Counter(tuple(r) for r in sample_records_for_review(staging, seed=12).collect())
    assert other != taken


def test_rating_is_monotone_and_mostly_right(spark):
    t = tables(spark)
    scored = impute_rating_class(t.reagdg).join(
        t.reagdg.select("BANCA", "NDG", "PERIODO_RIF", "PD_MEDIA", "CLASSE_UNICA_RATING").dropDuplicates(),
        ["BANCA", "NDG", "PERIODO_RIF", "PD_MEDIA"],
    ).collect()
    by_pd = sorted((float(r.PD_MEDIA), r.predicted_class) for r in scored)
    assert all(a[1] <= b[1] for a, b in zip(by_pd, by_pd[1:]))
    labelled = [r for r in scored if r.CLASSE_UNICA_RATING is not None]
    right = sum(r.predicted_class == r.CLASSE_UNICA_RATING for r in labelled)
    assert right >= 0.9 * len(labelled)
    assert t.reagdg.where(F.col("PD_MEDIA").isNotNull()).count() == impute_rating_class(t.reagdg).count()


def test_rating_model_holds_on_months_it_never_saw(spark):
    from ledgerfix.operators.rating import fit_rating_model

    t = tables(spark)
    train = t.reagdg.where(F.col("PERIODO_RIF") <= 202506)
    held_out = t.reagdg.where((F.col("PERIODO_RIF") > 202506) & F.col("CLASSE_UNICA_RATING").isNotNull()
                              & F.col("PD_MEDIA").isNotNull())
    model = fit_rating_model(train)
    scored = model.predict(held_out).select("CLASSE_UNICA_RATING", "predicted_class").collect()
    right = sum(r.CLASSE_UNICA_RATING == r.predicted_class for r in scored)
    assert scored and right >= 0.9 * len(scored)
