"""The whole ticket transform: fill, title-case, parse, derive, drop.

Every step is row-wise, so the plan is a scan followed by one projection: no shuffle and no Python
worker, and the same function serves batch and streaming inputs. Row count is preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketflow.operators.clean import drop_columns, fill_nulls, parse_timestamp, title_case_columns
from ticketflow.operators.features import add_derived
from ticketflow.rules import DOCUMENTED, Rules


def clean_tickets(df: DataFrame, rules: Rules = DOCUMENTED) -> DataFrame:
    """Fill nulls, then title-case, then parse the creation time, in that order."""
    out = fill_nulls(df, rules.fill_values)
    out = title_case_columns(out, rules.title_case_columns)
    return parse_timestamp(out, rules.timestamp_column, rules.timestamp_format, rules.strict_timestamps)


def process_tickets(df: DataFrame, rules: Rules = DOCUMENTED) -> DataFrame:
    """Clean, derive the five measures from cleaned values, and drop the long text columns."""
    out = add_derived(clean_tickets(df, rules), rules)
    return drop_columns(out, rules.drop_columns)
