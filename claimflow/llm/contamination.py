"""Find benchmark passages in documents by winnowing, then mark every word they cover.

Texts are hashed in runs of ``GRAM`` words, and of every ``WINDOW - GRAM + 1``
neighbouring hashes only the smallest is kept. Texts that share ``WINDOW`` words in a row
share all the hashes there, and so keep the same smallest one: no such passage is missed,
though most hashes are dropped before anything is joined. Documents that share a kept
hash with a benchmark item are then compared window by window, which extends each hit to
all words of the passage and discards chance hits.

Only DataFrame functions are used; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.session import Workspace

WINDOW, GRAM = 10, 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that are neither digits nor lower-case letters end a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """A hash per word; ASCII letters are lower-cased, and null has no words."""
    words = F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), BETWEEN_WORDS, -1), "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def windows(hashes: Column, size: int) -> Column:
    """Hashes of every ``size`` consecutive words, in order; the size is part of the hash."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - size + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), *(F.get(hashes, i + (k - 1)) for k in range(size))))


def smallest(grams: Column, of: int) -> Column:
    """The distinct smallest of every ``of`` neighbouring hashes."""
    starts = F.when(F.size(grams) >= of, F.sequence(F.lit(0), F.size(grams) - of)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.least(*(F.get(grams, i + k) for k in range(of)))))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those that benchmark passages cover, and the items they come from.

    An item's windows are its runs of 10 words; an item of fewer words is one window, and
    one without words has none. A document word is hit if it lies in a window of an item.
    ``items`` lists the ids of items with a window in the document, as text and sorted.
    Null and empty texts have no words. Rows equal in ``doc_id`` and text are reported once.
    Null ids are ids like any other, but a null item id is not listed. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "contamination")
    items = work.save(benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).filter(F.size("words") > 0), "items")
    count = F.size("words")
    short = sorted(r[0] for r in items.filter(count < WINDOW).select(count).distinct().collect())  # nine lengths at most
    sizes = [*short, WINDOW]

    def keys(df: DataFrame) -> DataFrame:
        """Adds ``keys``: what a text shares with any other text that holds one of its windows."""
        grams = df.withColumn("grams", windows(F.col("words"), GRAM))
        return grams.withColumn("keys", F.concat(
            smallest(F.col("grams"), WINDOW - GRAM + 1), *(windows(F.col("words"), n) for n in short))).drop("grams")

    whole = F.size("words") >= WINDOW
    item_keys = work.save(keys(items.filter(whole)).select(F.explode("keys").alias("key")).union(
        _item_windows(items.filter(~whole), short).select("window")).distinct(), "item-keys")
    source = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    texts = source.withColumn("words", word_hashes(F.col("text")))
    probed = keys(texts).select("doc_id", "version", F.size("words").alias("n_words"), F.explode_outer("keys").alias("key"))
    found = probed.join(item_keys.withColumn("found", F.lit(1)), "key", "left").groupBy("doc_id", "version").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.max("found").alias("found"))
    found = work.save(found, "found")

    suspects = found.filter("found = 1").select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    near = source.join(suspects, same, "left_semi").dropDuplicates(["doc_id", "version"]).withColumn(
        "words", word_hashes(F.col("text")))
    marked = None
    for n in sizes:
        part = near.select("doc_id", "version", F.lit(n).alias("n"), F.posexplode(windows(F.col("words"), n)).alias("at", "window"))
        marked = part if marked is None else marked.union(part)
    hits = marked.join(work.save(_item_windows(items, sizes), "item-windows"), "window").groupBy("doc_id", "version").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"), F.collect_set(F.struct("at", "n")).alias("runs"))
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["n"] - 1))))
    hits = hits.select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"),
                       F.size(covered).cast("bigint").alias("n_hit"), F.sort_array("items").alias("items"))
    return work.finish(found.join(hits, same, "left").select(
        "doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _item_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    """Every item's windows: its runs of ``WINDOW`` words, or all of a shorter one."""
    out = items.select("item_id", F.lit(None).cast("bigint").alias("window")).limit(0)
    for n in sizes:
        fits = F.size("words") >= n if n == WINDOW else F.size("words") == n
        out = out.union(items.filter(fits).select("item_id", F.explode(windows(F.col("words"), n))))
    return out.distinct()
