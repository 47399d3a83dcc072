"""Distributed numbering and running totals of a DataFrame in a total order.

A window without ``partitionBy`` moves every row into a single task. Here the
rows are range-partitioned and sorted by Spark, the sorted partitions are
checkpointed so their contents stay fixed, each partition's total gives the
next one's start (one small row per partition), and totals run within each
partition only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.session import checkpoint_root


def with_running_total(df: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and including each row, in the given order without ties."""
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_rows.withColumn("_part", F.spark_partition_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.sum(amount).over(within))
        .drop("_part", "_offset")
    )


def with_global_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Add a 0-based position ``name`` in the given order, which must be total (no ties)."""
    numbered = with_running_total(df, order, F.lit(1), name)
    return numbered.withColumn(name, (F.col(name) - 1).cast("bigint"))
