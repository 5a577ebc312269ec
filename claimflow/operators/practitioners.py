"""Find the listings of several provider directories that mean the same practitioner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.components import connected_components
from claimflow.session import Workspace


def _variants(name: str) -> Column:
    """A name and every string that is left when one of its characters goes.

    Names that differ by one inserted, dropped or replaced character have one of these in common.
    """
    n = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.concat(
        F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.length(n))))
    return F.array_distinct(F.concat(F.array(n), shorter))


def _to_first(rows: DataFrame, *same: str) -> DataFrame:
    """Links from every listing to the smallest of those that agree in ``same``: no pairs within a group."""
    first = rows.groupBy(*same).agg(F.min("listing_id").alias("b"))
    return rows.join(first, list(same)).select(F.col("listing_id").alias("a"), "b")


def alike_names(people: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``people (person, zip, last, first)`` in one ZIP area whose names differ by a character at most each.

    Only people who share a variant of both names are compared. How many can is limited by the
    length of the names and the alphabet, however many people live in an area. First names are
    varied only where a variant of the last name is shared, which few are. Variants take many
    times the room of the names, more than Spark expects, so the joins are told not to broadcast them.
    """
    by_last = people.withColumn("l", F.explode(_variants("last")))
    shared = by_last.groupBy("zip", "l").agg(F.count(F.lit(1)).alias("people")).filter("people > 1")
    keys = by_last.join(shared.hint("merge"), ["zip", "l"], "left_semi").withColumn("f", F.explode(_variants("first")))
    other = keys.select("zip", "l", "f", *[F.col(c).alias(f"other_{c}") for c in ("person", "last", "first")])
    close = [F.levenshtein(F.col(c), F.col(f"other_{c}")) <= 1 for c in ("last", "first")]
    return keys.join(other.hint("merge"), ["zip", "l", "f"]).filter(F.col("person") < F.col("other_person")).filter(close[0] & close[1]).select(
        F.col("person").alias("a"), F.col("other_person").alias("b")).distinct()


def link_listings(work: Workspace, listings: DataFrame) -> DataFrame:
    """``listing_id, practitioner_id, listings`` for every listing.

    Listings are linked by an equal, usable NPI, or by an equal ZIP area and alike names.
    Those linked directly or through others are one practitioner, named by the smallest id.
    """
    name = lambda c: F.lower(F.trim(c))
    rows = work.save(listings.select(F.col("LISTING_ID").alias("listing_id"), F.col("ZIP").alias("zip"), F.col("NPI").alias("npi"),
                                     name("LAST_NM").alias("last"), name("FIRST_NM").alias("first")).distinct(), "listings")
    numbered = rows.filter(F.col("npi").rlike(r"\A[0-9]{10}\z") & (F.col("npi") != "0" * 10))
    named = rows.filter("zip is not null and last != '' and first != ''")
    people = named.groupBy("zip", "last", "first").agg(F.min("listing_id").alias("person"))
    links = _to_first(numbered, "npi").union(_to_first(named, "zip", "last", "first")).union(alike_names(people))
    groups = connected_components(work, links)
    ids = rows.select("listing_id").distinct()
    found = ids.join(groups.withColumnRenamed("id", "listing_id"), "listing_id", "left").select(
        "listing_id", F.coalesce("component", "listing_id").alias("practitioner_id"))
    sizes = found.groupBy("practitioner_id").agg(F.count(F.lit(1)).alias("listings"))
    return work.finish(found.join(sizes, "practitioner_id").select("listing_id", "practitioner_id", "listings"))
