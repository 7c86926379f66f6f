"""Consecutive row numbers in a global order, without a single-partition window.

The rows are range-partitioned and sorted on the order columns, each row
records its partition and its position inside it, and the result is written
out so that the numbering is fixed. Partition sizes (one row per partition)
then give each partition's offset. A hot key cannot overload one task: range
partitioning splits on the full order key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_table

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[str | Column], name: str, folder: str) -> DataFrame:
    """``df`` plus a 0-based ``name`` column following ``order``."""
    spark = df.sparkSession
    columns = df.columns
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    write_table(placed, folder)
    placed = spark.read.parquet(folder)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over all of them is tiny.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return placed.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + position).alias(name))
