"""Timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_exact_timestamp(col: Column, fmt: str, strict: bool = False) -> Column:
    """Parse text that matches `fmt` as a whole and is a real calendar time.

    Anything else becomes null, so no row is lost; with `strict=True` bad text fails the job instead.
    """
    if strict:
        return F.to_timestamp(col, fmt)
    return F.try_to_timestamp(col, F.lit(fmt))
