"""Global row positions under a sort order, computed without one-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def global_positions(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """``df`` with a 0-based position under ``order`` (ties in arbitrary order).

    Rows are range-partitioned and sorted across tasks; a row's position is
    its partition's offset (a running sum over one count per partition) plus
    its index inside the partition.  The sorted rows are written to the
    checkpoint folder first, so order and positions are fixed.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    first_in_partition = F.shiftleft(F.col("__pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__offset") + F.col("__mid") - first_in_partition)
            .drop("__pid", "__mid", "__offset"))
