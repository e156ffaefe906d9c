"""Single-step jobs over the raw ticket rows: one cleaning step or one derived measure each.

Each returns one row per ticket row (repeats kept) with ticket_id, upload_id and the result column.
They share the pipeline's expressions, so Catalyst prunes everything a job does not select and the
plan is a scan plus a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions import parse_exact_timestamp
from ticketflow.operators.clean import drop_columns, fill_nulls, title_case_columns
from ticketflow.operators.features import derived_columns
from ticketflow.operators.pipeline import clean_tickets
from ticketflow.plans.reference_sql import PROCESSED_ROWS_SQL, duck_title
from ticketflow.rules import DOCUMENTED, LITERAL, Rules
from ticketflow.schema import CATEGORY_COLUMNS, LONG_TEXT_COLUMNS
from ticketflow.session import table

_IDS = ("ticket_id", "upload_id")


def _fill(spark: SparkSession, root: str, column: str) -> DataFrame:
    df = table(spark, root, "tickets")
    filled = fill_nulls(df, {column: DOCUMENTED.fill_value(column)})
    return filled.select(*_IDS, column)


def fill_region(spark: SparkSession, root: str) -> DataFrame:
    """Missing region becomes 'Unknown'; blanks and other spellings are kept."""
    return _fill(spark, root, "region")


def fill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing resolution summary becomes 'Pending', whatever the status."""
    return _fill(spark, root, "resolution_summary")


def fill_hours(spark: SparkSession, root: str) -> DataFrame:
    """Missing resolution hours become 0.0; NaN and negative hours are kept."""
    return _fill(spark, root, "resolution_time_hours")


def title_case(spark: SparkSession, root: str) -> DataFrame:
    """The ten categorical columns title-cased, without filling or trimming."""
    df = table(spark, root, "tickets")
    return title_case_columns(df, CATEGORY_COLUMNS).select(*_IDS, *CATEGORY_COLUMNS)


def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Creation time as a timestamp; text that is not an exact real time becomes null."""
    df = table(spark, root, "tickets")
    ts = parse_exact_timestamp(F.col("created_at"), DOCUMENTED.timestamp_format)
    return df.select(*_IDS, ts.alias("created_at"))


def drop_long_text(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket column except the two long free-text ones."""
    return drop_columns(table(spark, root, "tickets"), LONG_TEXT_COLUMNS)


def _derived(spark: SparkSession, root: str, name: str, rules: Rules = DOCUMENTED) -> DataFrame:
    cleaned = clean_tickets(table(spark, root, "tickets"), rules)
    return cleaned.select(*_IDS, derived_columns(rules)[name].alias(name))


def is_resolved(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "is_resolved")


def sla_breached(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "sla_breached")


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "sentiment_score")


def sentiment_score_literal(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "sentiment_score", LITERAL)


def csat_bucket(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "csat_bucket")


def csat_bucket_literal(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "csat_bucket", LITERAL)


def resolution_speed(spark: SparkSession, root: str) -> DataFrame:
    return _derived(spark, root, "resolution_speed")


# Reference SQL (DuckDB) over the `tickets` view, one statement per job above.
FILL_REGION_SQL = "SELECT ticket_id, upload_id, coalesce(region, 'Unknown') AS region FROM tickets"
FILL_SUMMARY_SQL = (
    "SELECT ticket_id, upload_id, coalesce(resolution_summary, 'Pending') AS resolution_summary "
    "FROM tickets"
)
FILL_HOURS_SQL = (
    "SELECT ticket_id, upload_id, coalesce(resolution_time_hours, 0.0) AS resolution_time_hours "
    "FROM tickets"
)
TITLE_CASE_SQL = "SELECT ticket_id, upload_id, " + ", ".join(
    f"{duck_title(c)} AS {c}" for c in CATEGORY_COLUMNS
) + " FROM tickets"
PARSE_CREATED_AT_SQL = (
    "SELECT ticket_id, upload_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at "
    "FROM tickets"
)
DROP_LONG_TEXT_SQL = "SELECT * EXCLUDE (initial_message, agent_first_reply) FROM tickets"
IS_RESOLVED_SQL = f"SELECT ticket_id, upload_id, is_resolved FROM ({PROCESSED_ROWS_SQL})"
SLA_BREACHED_SQL = f"SELECT ticket_id, upload_id, sla_breached FROM ({PROCESSED_ROWS_SQL})"
SENTIMENT_SCORE_SQL = f"SELECT ticket_id, upload_id, sentiment_score FROM ({PROCESSED_ROWS_SQL})"
CSAT_BUCKET_SQL = f"SELECT ticket_id, upload_id, csat_bucket FROM ({PROCESSED_ROWS_SQL})"
RESOLUTION_SPEED_SQL = f"SELECT ticket_id, upload_id, resolution_speed FROM ({PROCESSED_ROWS_SQL})"
SENTIMENT_SCORE_LITERAL_SQL = f"""
SELECT ticket_id, upload_id,
  CASE {duck_title('customer_sentiment')} WHEN 'Very_Negative' THEN -2 WHEN 'Negative' THEN -1
       WHEN 'Neutral' THEN 0 WHEN 'Positive' THEN 1 WHEN 'Very_Positive' THEN 2 ELSE 0 END
       AS sentiment_score
FROM tickets"""
CSAT_BUCKET_LITERAL_SQL = """
SELECT ticket_id, upload_id,
  CASE WHEN csat_score <= 2 THEN 'Detractor' WHEN csat_score = 3 THEN 'Neutral' ELSE 'Promoter' END
       AS csat_bucket
FROM tickets"""
