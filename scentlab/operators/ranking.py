"""Distributed positions: the rank of each row within a group, without one-task windows.

A window with ``partitionBy(group)`` sorts each whole group in a single task,
and a window without partitioning sorts the whole input in one task. For
groups that can be large (every dog name of a facet, every listing link) the
position is computed instead the way ``zipWithIndex`` does it:

1. range-partition and sort by (group, order) so every task holds a contiguous
   slice of the global order, and tag rows with the partition id;
2. write that result once to the checkpoint folder, which pins the partition
   assignment (range bounds come from sampling and must not be recomputed
   differently); the partition id is kept as a column;
3. count rows per (partition, group) - a table of at most partitions x groups
   rows - and turn the counts into offsets with a running sum;
4. position = offset of the slice + row number inside the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scentlab.session import materialize


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[Column]) -> DataFrame:
    """Add ``position`` (bigint, zero-based) of each row within its group by ``order_cols``."""
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    tagged = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id()),
        "ranked",
    )
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    return (
        tagged.join(offsets, ["_pid", *group_cols])
        .withColumn("position", F.col("_off") + F.row_number().over(inside) - 1)
        .drop("_pid", "_off")
    )
