"""Every job with reference SQL returns exactly what its SQL returns (as a bag of rows)."""

from __future__ import annotations

import pytest

from ledgerfix.plans import folder
from tests.conftest import as_bag, data_dir, duck

NAMES = folder.jobs_with_reference_sql()


# These select rows only where the latest request names keys of the masters.
FILLED = ["correct_accounts", "correct_account_attributes", "correct_measures", "correct_measure_source_rows"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    df = getattr(folder, name)(spark, data_dir(scale))
    got_cols = df.columns
    got = as_bag(df.collect())
    res = duck(scale).execute(folder.reference_sql(name))
    want_cols = [d[0] for d in res.description]
    want = as_bag(res.fetchall())
    assert got_cols == want_cols
    assert got == want
