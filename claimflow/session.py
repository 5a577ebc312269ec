"""Session helpers: where a run keeps the data it writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh folder of its own; on a
    cluster the setting must name storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="claimflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/claimflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, on whatever file system holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class Workspace:
    """Tables that a run writes to the shared folder to cut its lineage.

    A step that reads a written table never recomputes what came before it,
    so losing an executor costs one step at most. ``finish`` writes the run's
    result apart from the working tables and removes those.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, name)
        self._made: list[str] = []
        self._tables: list[str] = []

    def save(self, df: DataFrame, name: str, split_by: str | None = None) -> DataFrame:
        """Write ``df`` once, optionally in a folder per value of a column, and return it as read back."""
        path = f"{self.root}/{name}"
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(split_by) if split_by else writer).parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def save_buckets(self, df: DataFrame, name: str, buckets: int, by: str, sort: str) -> DataFrame:
        """Write ``df`` once, the rows of each ``by`` value in one of ``buckets``, and return it as read back.

        Work on groups of ``by`` then needs no shuffle. Spark knows buckets by the session's
        catalog only, so the files get an entry there until they are discarded.
        """
        path, table = f"{self.root}/{name}", f"claimflow_{name}_{uuid.uuid4().hex}"
        self._made.append(path)
        self._tables.append(table)
        (df.write.option("compression", "zstd").option("path", path).format("parquet")
           .bucketBy(buckets, by).sortBy(by, sort).saveAsTable(table))
        return self.spark.table(table)

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result, remove the working tables, and return the result as read back."""
        path = f"{self.root}-result"
        df.write.parquet(path)
        self.discard()
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Remove the tables written by ``save`` and ``save_buckets``."""
        while self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")
        while self._made:
            remove_folder(self.spark, self._made.pop())
