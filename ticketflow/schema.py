"""Column lists and declared schemas of the ticket export and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns an export file carries, in the export tool's order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "ticket_id",
    "created_at",
    "priority",
    "status",
    "channel",
    "customer_id",
    "customer_segment",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
    "platform",
    "resolution_time_hours",
    "reopened",
    "resolution_summary",
    "csat_score",
    "customer_sentiment",
    "initial_message",
    "agent_first_reply",
    "assigned_agent",
)

# Categorical columns that cleaning title-cases.
CATEGORY_COLUMNS: tuple[str, ...] = (
    "priority",
    "status",
    "channel",
    "customer_segment",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
    "platform",
    "customer_sentiment",
)

# Free-text columns that are too long for the processed layer.
LONG_TEXT_COLUMNS: tuple[str, ...] = ("initial_message", "agent_first_reply")

# Columns the processing appends, in order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "is_resolved",
    "sla_breached",
    "sentiment_score",
    "csat_bucket",
    "resolution_speed",
)

_TYPES = {
    "resolution_time_hours": T.DoubleType(),
    "reopened": T.IntegerType(),
    "csat_score": T.IntegerType(),
}


def export_type(name: str) -> T.DataType:
    """Declared type of an export column; everything not numeric is text."""
    return _TYPES.get(name, T.StringType())


# One ticket row per record found in a landing file, with the file it came in.
TICKETS_SCHEMA = T.StructType(
    [T.StructField(c, export_type(c), True) for c in EXPORT_COLUMNS]
    + [T.StructField("upload_id", T.LongType(), True)]
)

# Object notifications of the landing bucket.
UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("sequencer", T.StringType(), True),
    ]
)

# Physical lines of landing files that arrive as raw text.
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Messages sent on tickets after their opening message: times and kinds, no text.
TICKET_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("ticket_id", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("agent", T.StringType(), True),
    ]
)

TICKET_COLUMNS: tuple[str, ...] = tuple(TICKETS_SCHEMA.fieldNames())

# Columns of the processed table: ticket columns minus long text, then derived ones.
PROCESSED_COLUMNS: tuple[str, ...] = tuple(
    c for c in TICKET_COLUMNS if c not in LONG_TEXT_COLUMNS
) + DERIVED_COLUMNS
