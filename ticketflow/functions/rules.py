"""Rule expressions: flags, limits, label maps and ordered bands.

Rules are literals, so Catalyst folds them into the projection; no join or UDF is involved.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_in(col: Column, values: Iterable[object]) -> Column:
    """1 when the value equals one of `values`, otherwise 0 (null included)."""
    return F.when(col.isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def exceeds_limit(key: Column, value: Column, limits: Sequence[tuple[str, float]]) -> Column:
    """1 when `value` is strictly above the limit of `key`; keys without a limit give 0.

    NaN compares above every number in Spark, so a NaN value exceeds any limit.
    """
    expr = None
    for name, limit in limits:
        cond = (key == F.lit(name)) & (value > F.lit(float(limit)))
        expr = F.when(cond, F.lit(1)) if expr is None else expr.when(cond, F.lit(1))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(0))


def map_labels(
    col: Column,
    mapping: Sequence[tuple[str, int]],
    default: int,
    ignore_case: bool,
) -> Column:
    """Look a label up in `mapping`; unmatched labels and null give `default`."""
    if ignore_case:
        pairs = [(k.lower(), v) for k, v in mapping]
        key = F.lower(col)
    else:
        pairs = list(mapping)
        key = col
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default)).cast("int")


def _compare(col: Column, op: str, bound: object) -> Column:
    if op == "==":
        return col == F.lit(bound)
    if op == "<=":
        return col <= F.lit(bound)
    if op == "<":
        return col < F.lit(bound)
    if op == "in":
        return col.isin(list(bound))
    raise ValueError(f"unknown comparison {op!r}")


def bucketize(col: Column, bands: Sequence[tuple[str, object, str]], default: str | None) -> Column:
    """Label of the first band whose comparison holds; otherwise `default`.

    A null input matches no band, so it gets `default`.
    """
    expr = None
    for op, bound, label in bands:
        cond = _compare(col, op, bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = F.lit(default).cast("string")
    if expr is None:
        return default_col
    return expr.otherwise(default_col)
