"""What many patients have in common: diagnoses that occur together, and procedures in the same order.

Both look for single codes first, then pairs, then triples, and build each only from
frequent smaller ones, since no set is more frequent than its parts. Patients are joined on
the frequent codes they have, so one with thousands of codes costs no more than the
frequent ones among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import Workspace

LEAST_PATIENTS, LEAST_PERCENT = 10, 1


def code_name() -> Column:
    return F.concat_ws(":", "code_system", "code")


def _frequent(found: DataFrame, total: int, *by: str) -> DataFrame:
    """Groups shared by enough patients; ``found`` holds each patient of a group once."""
    counts = found.groupBy(*by).agg(F.count(F.lit(1)).alias("patients"))
    return counts.filter((F.col("patients") >= LEAST_PATIENTS) & (100 * F.col("patients") >= LEAST_PERCENT * total))


def _as(df: DataFrame, **names: str) -> DataFrame:
    return df.select("patient", *[F.col(old).alias(new) for new, old in names.items()])


def codes_together(work: Workspace, diagnoses: DataFrame) -> DataFrame:
    """Sets of two or three codes of ``diagnoses (patient, code)`` that patients have together more often than by chance."""
    held = work.save(diagnoses.distinct(), "held")
    total = held.select("patient").distinct().count()
    codes = _frequent(held, total, "code")
    held = work.save(held.join(codes, "code", "left_semi"), "frequent")
    pairs = _as(held, a="code").join(_as(held, b="code"), "patient").filter("a < b")
    frequent = work.save(_frequent(pairs, total, "a", "b"), "pairs")
    both = lambda a, b: frequent.select(F.col("a").alias(a), F.col("b").alias(b))
    triples = (pairs.join(both("a", "b"), ["a", "b"], "left_semi").join(_as(held, c="code"), "patient").filter("b < c")
               .join(both("b", "c"), ["b", "c"], "left_semi").join(both("a", "c"), ["a", "c"], "left_semi"))
    found = frequent.select("a", "b", F.lit(None).cast("string").alias("c"), "patients").union(
        _frequent(triples, total, "a", "b", "c").select("a", "b", "c", "patients"))
    lift = F.col("patients") / total
    for side in ("a", "b", "c"):
        share = codes.select(F.col("code").alias(side), (F.col("patients") / total).alias(f"share_{side}"))
        found = found.join(share, side, "left")
        lift = lift / F.coalesce(F.col(f"share_{side}"), F.lit(1.0))
    return work.finish(found.select(*[F.col(c).alias(f"code_{k + 1}") for k, c in enumerate("abc")], "patients", lift.alias("lift")).filter(
        "lift > 1"))


def pathways(work: Workspace, procedures: DataFrame) -> DataFrame:
    """Sequences of two or three codes of ``procedures (patient, code, day)`` that many patients go through on later and later days.

    A patient follows a, b if the first a is earlier than the last b, and a, b, c if the
    first b after the first a is earlier than the last c.
    """
    days = work.save(procedures.distinct(), "days")
    total = days.select("patient").distinct().count()
    codes = _frequent(days.select("patient", "code").distinct(), total, "code")
    days = work.save(days.join(codes, "code", "left_semi"), "frequent")
    ends = work.save(days.groupBy("patient", "code").agg(F.min("day").alias("first"), F.max("day").alias("last")), "ends")
    pairs = _as(ends, a="code", first="first").join(_as(ends, b="code", last="last"), "patient").filter("first < last")
    frequent = work.save(_frequent(pairs, total, "a", "b"), "pairs")
    both = lambda a, b: frequent.select(F.col("a").alias(a), F.col("b").alias(b))
    reached = (pairs.select("patient", "a", "b", "first").join(both("a", "b"), ["a", "b"], "left_semi")
               .join(_as(days, b="code", day="day"), ["patient", "b"]).filter("day > first")
               .groupBy("patient", "a", "b").agg(F.min("day").alias("reached")))
    triples = (reached.join(_as(ends, c="code", last="last"), "patient").filter("reached < last")
               .join(both("b", "c"), ["b", "c"], "left_semi").join(both("a", "c"), ["a", "c"], "left_semi"))
    found = frequent.select("a", "b", F.lit(None).cast("string").alias("c"), "patients").union(
        _frequent(triples, total, "a", "b", "c").select("a", "b", "c", "patients"))
    return work.finish(found.select(*[F.col(c).alias(f"step_{k + 1}") for k, c in enumerate("abc")], "patients",
                                    (F.col("patients") / total).alias("share")))
