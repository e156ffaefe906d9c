"""Running sums within a group that may be very large (a huge file, a hot key).

A plain window partitioned by the group sorts the whole group in one task. Here the group is cut
into fixed-size chunks of its order column: each chunk gets a local running sum in its own task,
and chunk offsets come from a second, tiny running sum over per-chunk totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    out: str,
    chunk_size: int = 1 << 16,
) -> DataFrame:
    """Add `out`, the inclusive running sum of `value` within `group` ordered by `order`.

    `order` must be an integer column (such as a line number); rows are chunked by its value.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_size)).cast("long")
    rows = df.withColumn("_chunk", chunk)
    totals = rows.groupBy(group, "_chunk").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = rows.withColumn(out, F.sum(value).over(local))
    return (
        summed.join(offsets, [group, "_chunk"], "inner")
        .withColumn(out, F.col(out) + F.col("_offset"))
        .drop("_chunk", "_offset")
    )
