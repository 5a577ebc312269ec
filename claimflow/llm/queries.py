"""The corpus operators applied to whole tables of a Parquet zone, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import language, packing, quality, toxicity, warc
from claimflow.llm.contamination import contamination
from claimflow.llm.near_duplicates import near_duplicates
from claimflow.llm.phrases import mine_phrases
from claimflow.llm.repeated_bytes import remove_repeated_bytes
from claimflow.llm.repeated_lines import remove_repeated_lines
from claimflow.llm.vector_search import top_k
from claimflow.session import Workspace
from claimflow.sources.feeds import read_table


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of three lines, or 50 words, and more that stand in an earlier one."""
    return remove_repeated_lines(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: 85 % of their three-word shingles in common."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, similarity_percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token piece of every document lies in sequences of 1024, with a checksum of its ids."""
    work = Workspace(spark, "packing")
    pieces = packing.token_pieces(work, read_table(spark, root, "documents"))
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return work.finish(packing.place_pieces(checked).select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", F.col("tokens").alias("doc_tokens"),
        "sequence_id", "offset"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and list every record as read back from them."""
    work = Workspace(spark, "archives")
    index = warc.write_archives(read_table(spark, root, "pages"), work)
    return work.finish(warc.read_records(index, with_payload=False).drop("payload"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is a multiple of 20."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in how many items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents")
    model = toxicity.learn(docs, read_table(spark, root, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from how simple labellers agree, and whether it is accepted."""
    docs = read_table(spark, root, "documents")
    return quality.score(docs, quality.learn(docs))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands earlier, in strings of 100 bytes, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])
    found = remove_repeated_bytes(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", (F.octet_length("kept") + size).alias("n_bytes"), size.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of every language whose words stand together most, for how frequent they are."""
    return mine_phrases(read_table(spark, root, "documents").select("lang", "text"))
