"""Time-window helpers that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def flag_recent_predecessor(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    horizon_hours: int,
    out: str = "has_predecessor",
    buckets_per_horizon: int = 7,
) -> DataFrame:
    """Flag rows whose key has another row at most `horizon_hours` earlier.

    A row at the same time counts as earlier when its `tiebreak` is smaller. Rows are split into
    (key, time bucket) groups, each 1/`buckets_per_horizon` of the horizon wide, so a key with many
    rows, even in a burst, spreads over many tasks. The predecessor of a row is the previous row in
    its bucket; for the first row of a bucket it is the latest row of the preceding
    `buckets_per_horizon` buckets (anything older is more than one horizon away). Those latest
    times are copied forward to the buckets they can serve, so no window spans a whole key.
    """
    horizon = horizon_hours * _MICROS_PER_HOUR
    width = max(horizon // buckets_per_horizon, 1)
    micros = F.unix_micros(F.col(ts))
    rows = df.withColumn("_bucket", F.floor(micros / F.lit(width)).cast("long"))
    last = rows.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    reach = F.sequence(F.lit(1), F.lit(buckets_per_horizon))
    served = (
        last.select(key, F.explode(reach).alias("_k"), "_bucket", "_last")
        .withColumn("_bucket", F.col("_bucket") + F.col("_k"))
        .groupBy(key, "_bucket")
        .agg(F.max("_last").alias("_prev_bucket_last"))
    )
    w = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tiebreak))
    with_prev = rows.withColumn("_prev", F.lag(ts).over(w))
    # Rows without a key count as one key, in the windows and here.
    served = served.withColumnsRenamed({key: "_served_key", "_bucket": "_served_bucket"})
    same = F.col(key).eqNullSafe(F.col("_served_key")) & (F.col("_bucket") == F.col("_served_bucket"))
    joined = with_prev.join(served, same, "left").drop("_served_key", "_served_bucket")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    gap = micros - F.unix_micros(prev)
    flag = F.coalesce(gap <= F.lit(horizon), F.lit(False))
    return joined.withColumn(out, flag).drop("_bucket", "_prev", "_prev_bucket_last")


def trailing_daily(
    daily: DataFrame,
    day: str,
    sums: list[str],
    days: int,
) -> DataFrame:
    """Sum columns over the trailing `days` calendar days ending on each day present in `daily`.

    Each daily row is copied to the `days` days it contributes to and summed again, so no window
    runs over the whole table in one task.
    """
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), day, *sums
    ).select(F.date_add(F.col(day), F.col("_k")).alias(day), *sums)
    summed = spread.groupBy(day).agg(*[F.sum(c).alias(c) for c in sums])
    return summed.join(daily.select(day), day, "left_semi")
