"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the step before it
kept, decides over all of them, and hands on what it keeps with the same columns. The
last returns the token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import packing, quality
from claimflow.llm.contamination import WINDOW, contamination, word_hashes
from claimflow.llm.near_duplicates import near_duplicates
from claimflow.llm.repeated_lines import remove_repeated_lines
from claimflow.session import Workspace
from claimflow.sources.feeds import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, learned from these documents, accepts.

    Each row is judged by its text alone, so ids may be null or repeat.
    """
    return quality.accepted(docs, quality.learn(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those left without a word go.

    Null ids come before all others. Rows equal in id and text lose the same lines.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rest = remove_repeated_lines(rows, removed_column="lines_removed")
    kept = rest.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("lines_removed") == 0, F.col("row.n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies: five-word shingles, similarity 0.8.

    It is the one with the smallest id. Ids may be null or repeat, so every row gets a key of
    its own, which is written with the row and therefore stays the same.
    """
    work = Workspace(spark, "copies")
    rows = work.save(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
    groups = near_duplicates(rows.select("key", "row.text"), id_column="key").select("key", "component_id")
    place = F.struct("row.doc_id", F.xxhash64("row.text").alias("version"), "key").alias("place")
    members = groups.join(rows.select("key", place), "key")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = members.join(first, "component_id").filter(F.col("key") != F.col("first.key")).select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item, and aren't a shorter item as a whole.

    A shorter item, such as "yes", says nothing about a document that merely holds it.
    """
    items = read_table(spark, root, "benchmark").withColumn("words", word_hashes(F.col("text")))
    version = F.xxhash64("text").alias("version")
    hits = contamination(docs, items.filter(F.size("words") >= WINDOW)).filter("n_hit > 0").select("doc_id", "version")
    short = items.filter(F.size("words").between(1, WINDOW - 1)).select("words").distinct()
    if not short.isEmpty():
        texts = docs.select("doc_id", version, word_hashes(F.col("text")).alias("words"))
        hits = hits.union(texts.filter(F.size("words") < WINDOW).join(short, "words", "left_semi").select("doc_id", "version"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), version)
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (rows["version"] == hits["version"])
    return rows.join(hits, same, "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in sequences of 1024.

    Every row is packed, whether its id is null, repeated or neither.
    """
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_junk),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a Parquet zone, each written and read again.

    A stage's table is removed once the next one is written.
    """
    docs, before = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        work = Workspace(spark, f"corpus-{name}")
        docs = work.save(stage(spark, docs, root), name)
        if before:
            before.discard()
        before = work
    return docs
