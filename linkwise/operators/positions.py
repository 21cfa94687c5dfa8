"""Global, gap-free positions in a sort order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the full sort key (Spark samples
the key to choose balanced boundaries, so a value shared by many rows is
split on the later columns), sorted within each partition, and numbered
there; each partition then adds the number of rows in the partitions
before it.  Only one row per partition reaches the offset computation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwise.session import cut_lineage, shuffle_partitions


def with_positions(df: DataFrame, order: list[Column], name: str, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 0-based position of each row in ``order``, plus ``start``.

    Rows equal on every column of ``order`` get consecutive positions in an
    arbitrary order among themselves.  The result is materialised with a
    table in the shared folder, so a lost executor recomputes nothing
    ambiguous.  ``df`` is persisted while the range boundaries are sampled,
    so its plan runs once.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ranged.withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
        "positions",
    )
    source.unpersist()
    sizes = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_size"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pos_part", F.coalesce(F.sum("_pos_size").over(before), F.lit(0)).alias("_pos_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, (F.col("_pos_offset") + F.col("_pos_index") + F.lit(start)).cast("long"))
        .drop("_pos_part", "_pos_index", "_pos_offset")
    )


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and every row before it in ``order``.

    Rows are ranged and summed per partition; each partition adds the totals
    of the partitions before it, so no single task sees every row.
    """
    n = shuffle_partitions(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    inside = Window.partitionBy("_rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = cut_lineage(
        source.repartitionByRange(n, *order).withColumn("_rt_part", F.spark_partition_id()),
        "running-total",
    )
    source.unpersist()
    sums = ranged.groupBy("_rt_part").agg(F.sum(value).alias("_rt_sum"))
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_rt_part", F.coalesce(F.sum("_rt_sum").over(before), F.lit(0)).alias("_rt_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_rt_part")
        .withColumn(name, (F.col("_rt_offset") + F.sum(value).over(inside)).cast("long"))
        .drop("_rt_part", "_rt_offset")
    )
