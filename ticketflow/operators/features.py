"""Derived ticket measures, computed from cleaned columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions import bucketize, exceeds_limit, flag_in, map_labels
from ticketflow.rules import DOCUMENTED, Rules


def is_resolved(rules: Rules = DOCUMENTED) -> Column:
    return flag_in(F.col("status"), rules.resolved_statuses)


def sla_breached(rules: Rules = DOCUMENTED) -> Column:
    return exceeds_limit(F.col("sla_plan"), F.col("resolution_time_hours"), rules.sla_limits)


def sentiment_score(rules: Rules = DOCUMENTED) -> Column:
    return map_labels(
        F.col("customer_sentiment"),
        rules.sentiment_scores,
        rules.sentiment_default,
        rules.sentiment_ignore_case,
    )


def csat_bucket(rules: Rules = DOCUMENTED) -> Column:
    return bucketize(F.col("csat_score"), rules.csat_bands, rules.csat_default)


def resolution_speed(rules: Rules = DOCUMENTED) -> Column:
    return bucketize(F.col("resolution_time_hours"), rules.speed_bands, rules.speed_default)


def derived_columns(rules: Rules = DOCUMENTED) -> dict[str, Column]:
    """The five derived columns in output order."""
    return {
        "is_resolved": is_resolved(rules),
        "sla_breached": sla_breached(rules),
        "sentiment_score": sentiment_score(rules),
        "csat_bucket": csat_bucket(rules),
        "resolution_speed": resolution_speed(rules),
    }


def add_derived(df: DataFrame, rules: Rules = DOCUMENTED) -> DataFrame:
    """Append the derived columns; all of them read the already cleaned values."""
    return df.withColumns(derived_columns(rules))
