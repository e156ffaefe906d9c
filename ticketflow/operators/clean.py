"""Cleaning steps: fill nulls, title-case categories, parse the creation time, drop long text.

Each step is one projection over columns that exist, so a table that lacks some of them still works
and unknown columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions import parse_exact_timestamp, title_case


def fill_nulls(df: DataFrame, defaults: Mapping[str, object] | Iterable[tuple[str, object]]) -> DataFrame:
    """Replace nulls of the named columns with their default.

    Only nulls are replaced: NaN, blanks and other spellings stay. Integer columns filled with a
    float widen to double, as a coalesce with a double literal does.
    """
    items = defaults.items() if isinstance(defaults, Mapping) else defaults
    present = set(df.columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in items if c in present}
    )


def title_case_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Title-case each named column that exists (see `ticketflow.functions.title_case`)."""
    present = set(df.columns)
    return df.withColumns({c: title_case(F.col(c)) for c in columns if c in present})


def parse_timestamp(df: DataFrame, column: str, fmt: str, strict: bool = False) -> DataFrame:
    """Parse a text column in place; a column that is already a timestamp is left unchanged."""
    if column not in df.columns:
        return df
    if dict(df.dtypes)[column] in ("timestamp", "timestamp_ntz"):
        return df
    return df.withColumn(column, parse_exact_timestamp(F.col(column), fmt, strict))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*columns)
