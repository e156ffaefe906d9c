"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def title_case(col: Column) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest.

    Nothing is trimmed and null stays null; other separators such as '_' or '-' do not start a word.
    """
    return F.initcap(col)


def term_array(col: Column) -> Column:
    """Lower-cased terms of a text, in order, repeats kept; null or empty text gives an empty array."""
    # Lower-casing first could turn one letter into a letter and a mark, which would cut the term.
    found = F.transform(F.regexp_extract_all(col, F.lit(TERM_PATTERN), 0), F.lower)
    return F.coalesce(found, F.array().cast("array<string>"))


def blank(col: Column) -> Column:
    """True for text that is empty or only white space (spaces, tabs, line breaks)."""
    return F.regexp_like(col, F.lit(r"^\s*$"))
