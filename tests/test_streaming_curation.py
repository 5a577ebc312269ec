"""Claim files that arrive over time give the tables that one run over all files gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow.operators import entities as E
from claimflow.sources import feeds as S
from tables import bag, data_dir
from test_pipeline import RUN


@pytest.fixture(scope="module")
def feeds(spark):
    return S.read_feeds(spark, data_dir("odd"))


def test_a_staged_row_gives_way_to_one_that_comes_first(spark, feeds):
    params = E.RunParams(**{**vars(RUN), "mergeable": True})
    patients = feeds["patient"].withColumn("half", F.pmod(F.xxhash64("PAT_BRTH_YR_NBR", "PAT_GENDER_CD"), F.lit(2)))
    halves = [E.stage_patient(patients.filter(F.col("half") == i).drop("half"), params) for i in (0, 1)]
    assert bag(E.merge_staged(halves[0].unionByName(halves[1])).collect()) == bag(E.stage_patient(feeds["patient"], RUN).collect())
