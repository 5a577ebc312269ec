"""How central providers are in the network of referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import Workspace

FOLLOW = 0.85
#: Passes over the network between two written tables.
PASSES = 8


def referral_weights(lines: DataFrame, providers: DataFrame) -> DataFrame:
    """``source, target, patients``: how many patients one provider referred to another, both in the provider feed."""
    known = providers.select("PROVIDER_ID").distinct()
    pairs = lines.select(F.col("REFERRING_PROVIDER_ID").alias("source"), F.col("RENDERING_PROVIDER_ID").alias("target"),
                         "PATIENT_ID").filter("source != target").distinct()
    for side in ("source", "target"):
        pairs = pairs.join(known, pairs[side] == known["PROVIDER_ID"], "left_semi")
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("patients"))


def referral_rank(work: Workspace, weights: DataFrame, precision: float = 1e-8) -> DataFrame:
    """Each provider's patients referred in and out, and its rank; the ranks add up to the number of providers.

    A rank is a small fixed share plus what referring providers pass on, in proportion to
    the patients referred. What providers without referrals would pass on goes to all alike,
    which only scales every rank. So the pass adds up what one, two, three and more
    steps bring, starting from one for everybody, and scales at the end. It stops when a
    step adds less than ``precision`` of any provider's sum.
    """
    weights = work.save(weights, "weights")
    sums = weights.select(F.col("source").alias("id"), F.lit(0).alias("i"), F.col("patients").alias("o")).union(
        weights.select("target", "patients", F.lit(0))).groupBy("id").agg(F.sum("i").alias("patients_in"), F.sum("o").alias("patients_out"))
    sums = work.save(sums, "providers")
    share = FOLLOW * F.col("patients") / F.col("patients_out")
    # A provider's link to itself carries its sum on, so each pass reads the state once.
    steps = weights.join(sums, F.col("source") == F.col("id")).select("source", "target", share.alias("share"), F.lit(0.0).alias("own")).union(
        sums.select("id", "id", F.lit(0.0), F.lit(1.0)))
    steps = work.save(steps, "steps")
    state = sums.select(F.col("id").alias("source"), F.lit(1.0).alias("new"), F.lit(1.0).alias("total"))
    done, passes = sums.isEmpty(), 0
    while not done:
        for _ in range(PASSES):
            state = state.join(steps, "source").groupBy("target").agg(
                F.sum(F.col("new") * F.col("share")).alias("new"), F.sum(F.col("total") * F.col("own")).alias("total")).select(
                F.col("target").alias("source"), "new", (F.col("total") + F.col("new")).alias("total"))
        passes += 1
        state = work.save(state, f"state-{passes}")
        done = state.agg(F.max(F.col("new") / F.col("total"))).first()[0] < precision
    scale = state.agg((F.count(F.lit(1)) / F.sum("total")).alias("scale")).first()[0]
    return work.finish(sums.join(state.withColumnRenamed("source", "id"), "id").select(
        F.col("id").alias("provider_id"), "patients_in", "patients_out", (F.col("total") * F.lit(scale)).alias("rank")))
