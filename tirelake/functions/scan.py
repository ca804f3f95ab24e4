"""Running sums that stay parallel when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width, in ``seq`` units, of the ranges a hot key's running sum is split into.
DEFAULT_BUCKET_WIDTH = 1 << 20


def prefix_sums(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column],
                inclusive: bool = True,
                bucket_width: int | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add, per output name, the running sum of its value per ``keys`` in ``order``.

    ``order`` must be unique within a key.  A plain window puts every row of a
    key into one task.  Here rows are cut into ``order`` ranges of
    ``bucket_width``; each (key, range) is summed in its own task, the small
    table of range totals gives every range its starting offset, and that
    offset is joined on (key, range) *before* the window, so the join and the
    window share one hash partitioning.  ``inclusive=False`` sums strictly
    earlier rows.  ``bucket_width=None`` uses one plain window per key.
    """
    frame_end = Window.currentRow if inclusive else -1
    names = list(values)
    tagged = df.withColumns({f"_v_{n}": F.coalesce(c, F.lit(0)) for n, c in values.items()})
    if bucket_width is None:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                 frame_end)
        return tagged.withColumns(
            {n: F.coalesce(F.sum(f"_v_{n}").over(w), F.lit(0)) for n in names}
        ).drop(*[f"_v_{n}" for n in names])
    tagged = tagged.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width))
                               .cast("bigint"))
    totals = tagged.groupBy(*keys, "_bucket").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    return (tagged.join(offsets, [*keys, "_bucket"], "left")
            .withColumns({n: F.coalesce(F.col(f"_o_{n}"), F.lit(0))
                          + F.coalesce(F.sum(f"_v_{n}").over(inner), F.lit(0)) for n in names})
            .drop("_bucket", *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names]))


def prefix_sum(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str,
               bucket_width: int | None = DEFAULT_BUCKET_WIDTH,
               inclusive: bool = True) -> DataFrame:
    """Single-column form of :func:`prefix_sums`."""
    return prefix_sums(df, keys, order, {out: value}, inclusive, bucket_width)
