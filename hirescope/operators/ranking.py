"""Global ranking without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. :func:`with_position` instead range-partitions the rows on the order
keys, numbers rows inside each partition, and adds the row count of all
earlier partitions -- a table with one row per partition, which is small and
is broadcast. The numbered frame is written once to the shared storage
first, so that the counts and the numbers come from the same stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1..n in the order of ``order``, without gaps.

    Rows that tie on every order key get consecutive positions in an
    unspecified order, so callers should order on a unique key.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, "ranked")
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition of ``ordered``: bounded by the partition count.
    numbered = ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_base")), "_pid")
    position = (F.col("_offset") + F.col("_rid") - F.col("_base") + 1).cast("int")
    return numbered.withColumn(name, position).drop("_pid", "_rid", "_offset", "_base")
