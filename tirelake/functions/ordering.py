"""Sort keys and dense 1-based positions without single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position over the whole frame in the given total order.

    A window without ``partitionBy`` would pull every row into one task. Here the
    frame is sorted in parallel and written once, with the partition and the place
    within it of each row. One count per partition then gives every partition its
    offset. The order must be total (break ties by a unique id), so that a task that
    runs again numbers its rows alike.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_pid", F.shiftright("_row", _LOCAL_BITS))
    offsets = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_pid", "_offset"))
    local = F.col("_row") - F.shiftleft("_pid", _LOCAL_BITS)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_pid", "_row", "_offset"))


def partition_position(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """1-based row number within each group (groups are one customer or order)."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
