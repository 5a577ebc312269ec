"""Every job with reference SQL returns exactly the rows its SQL states.

Jobs run over the sf0.01 tables and over the small odd tables, which carry
NULLs where the feeds allow them, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from claimflow import jobs
from claimflow.reference_sql import ERROR_LIST_QUERIES, QUERIES
from tables import assert_same_bag, data_dir, duck

JOB_NAMES = {"surrogate_id": "surrogate_ids"}


ALL = {**QUERIES, **ERROR_LIST_QUERIES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, root)
    expected = duck(root).sql(ALL[name])
    assert len(expected.columns) == len(df.columns)
    # Compare the columns the statement names, in its order.
    got = df.select(*[c for c in expected.columns]).collect()
    assert_same_bag(got, expected.fetchall())
