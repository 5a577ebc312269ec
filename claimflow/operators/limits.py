"""The first ``n`` rows under a total order, exactly, at any size of ``n``.

``orderBy(...).limit(n)`` is planned as a top-k: every map task keeps up to
``n`` rows and one task merges them all, so a large ``n`` pulls the whole
table through a single task. Here the rows are range-partitioned by the order
and written once, which fixes the partition boundaries and cuts the lineage.
Partition ``i`` then holds only keys ordered before those of partition
``i + 1``. The row count of each partition (one small row per partition)
locates the partition where the ``n``-th row falls. The result is every
earlier partition whole, plus the first rows of that one partition, so no
task handles more than one partition's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "_range_part"


def first_rows(df: DataFrame, order: Sequence[Column], n: int, work_path: str,
               partitions: int | None = None) -> DataFrame:
    """The ``n`` rows of ``df`` that come first under ``order``; all rows when there are fewer."""
    if n <= 0:
        return df.limit(0)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn(PART, F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(work_path)
    written = spark.read.parquet(work_path)
    counts = written.groupBy(PART).agg(F.count(F.lit(1)).alias("rows")).orderBy(PART).collect()
    seen = 0
    for row in counts:
        if seen + row["rows"] >= n:
            before = written.filter(F.col(PART) < row[PART])
            edge = written.filter(F.col(PART) == row[PART]).orderBy(*order).limit(n - seen)
            return before.unionByName(edge).drop(PART)
        seen += row["rows"]
    return written.drop(PART)
