"""Joins that stay spread over tasks, whatever the size of their sides and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """An equi-join that never gathers one side on the driver to broadcast it.

    Sizes are estimated from files. Repeated texts take little room there, and rows still to be
    exploded are counted once, so a side that seems small enough for a broadcast can fill the memory.
    """
    return left.hint("merge").join(right.hint("merge"), on, how)


def split_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """An equi-join on `on` that may be followed by a grouping on the same columns.

    Such a grouping would take over the join's partitions, and then adaptive execution may not split
    the partition of a hot key. The join gets one more key, computed from the others, so the
    grouping pre-aggregates and shuffles on its own.
    """
    both = F.xxhash64(*on)
    joined = shuffled_join(left.withColumn("_split", both), right.withColumn("_split", both), [*on, "_split"], how)
    return joined.drop("_split")
