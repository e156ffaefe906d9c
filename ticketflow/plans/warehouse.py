"""Tables for reporting: every past state of a ticket, and a star schema of current tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.publish import publish
from ticketflow.operators.state import arrival_key, latest_rows, with_arrival
from ticketflow.plans.etl import use_utc
from ticketflow.plans.reference_sql import processed_select
from ticketflow.plans.state import state_of
from ticketflow.schema import LONG_TEXT_COLUMNS, PROCESSED_COLUMNS, TICKET_COLUMNS
from ticketflow.session import run_dir, table

HISTORY_TABLE = "ticket_history"


def state_history(tickets: DataFrame, uploads: DataFrame) -> DataFrame:
    """The versions of each ticket with the time each one held.

    Rows of one upload are reduced to one state before the shuffle, so a ticket's history is at most
    as long as the number of files that hold it. Consecutive equal states form one version.
    """
    columns = [c for c in TICKET_COLUMNS if c not in LONG_TEXT_COLUMNS]
    rows = tickets.where(F.col("ticket_id").isNotNull()).select(*columns)
    states = latest_rows(rows, ["ticket_id", "upload_id"], F.xxhash64(*columns), columns)
    absent = {c: F.lit(None).cast("string") for c in LONG_TEXT_COLUMNS}
    processed = process_tickets(states.withColumns(absent)).select(*PROCESSED_COLUMNS)
    arrived = with_arrival(processed, uploads)
    order = Window.partitionBy("ticket_id").orderBy(arrival_key())
    content = F.struct(*(c for c in PROCESSED_COLUMNS if c not in ("ticket_id", "upload_id")))
    starts = arrived.withColumn("_same", content.eqNullSafe(F.lag(content).over(order))).where(~F.col("_same"))
    return starts.select(
        *PROCESSED_COLUMNS,
        F.row_number().over(order).cast("int").alias("version"),
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(order).alias("valid_to"),
    )


def ticket_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the history of all tickets as the table `ticket_history`, for reports as of any past time."""
    use_utc(spark)
    history = state_history(table(spark, root, "tickets"), table(spark, root, "uploads"))
    return spark.read.parquet(publish(history, HISTORY_TABLE, run_dir(spark, "ticket-history")).path)


#: The members of each dimension, by the name of its table.
DIMENSIONS = {
    "dim_customer": ("customer_key", ["customer_id"]),
    "dim_agent": ("agent_key", ["assigned_agent"]),
    "dim_issue": ("issue_key", ["product_area", "issue_type", "platform"]),
}
FACT_COLUMNS = (
    "priority", "status", "channel", "sla_plan", "region", "resolution_time_hours", "csat_score",
    "is_resolved", "sla_breached", "sentiment_score",
)


def update_dimension(tickets: DataFrame, name: str, key: str, members: list[str]) -> DataFrame:
    """Publish the dimension table `name` with the members of `tickets` added, and return it.

    Known members keep their keys; new ones get larger keys. Null is a member like any other.
    """
    spark = tickets.sparkSession
    found = tickets.select(F.struct(*members).alias("member")).distinct()
    known, last = None, -1
    if spark.catalog.tableExists(name):
        known = spark.table(name).select(key, *members)
        last = known.agg(F.max(key)).first()[0]
        last = -1 if last is None else last
        found = found.join(known.select(F.struct(*members).alias("member")), "member", "left_anti")
    added = found.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias(key), "member.*")
    every = added if known is None else known.unionByName(added)
    return spark.read.parquet(publish(every, name, run_dir(spark, name)).path)


def date_dimension(tickets: DataFrame) -> DataFrame:
    """One row per day from the first to the last creation date."""
    span = tickets.agg(F.min("created_date").alias("first"), F.max("created_date").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("created_date"))
    return days.select(
        "created_date",
        F.year("created_date").alias("year"),
        F.quarter("created_date").alias("quarter"),
        F.month("created_date").alias("month"),
        (F.weekday("created_date") + 1).alias("day_of_week"),
    )


def support_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish `fact_tickets` and its customer, agent, issue and date dimensions; returns the facts."""
    members = [c for _, columns in DIMENSIONS.values() for c in columns]
    tickets = state_of(spark, root, ["ticket_id", "created_at", *members, *FACT_COLUMNS])
    # The dimensions and the facts all read the current tickets.
    tickets = tickets.withColumn("created_date", F.to_date("created_at")).checkpoint()
    facts = tickets
    for name, (key, columns) in DIMENSIONS.items():
        dimension = update_dimension(tickets, name, key, columns)
        keys = dimension.select(F.struct(*columns).alias("_member"), key)
        facts = facts.withColumn("_member", F.struct(*columns)).join(keys, "_member").drop("_member")
    publish(date_dimension(tickets), "dim_date", run_dir(spark, "dim_date"))
    facts = facts.select("ticket_id", *(key for key, _ in DIMENSIONS.values()), "created_date", *FACT_COLUMNS)
    return spark.read.parquet(publish(facts, "fact_tickets", run_dir(spark, "fact_tickets")).path)


# Reference SQL (DuckDB) over the input tables registered as views.
_STATE = ", ".join(c for c in PROCESSED_COLUMNS if c not in ("ticket_id", "upload_id"))
TICKET_STATE_HISTORY_SQL = f"""
WITH a AS (SELECT upload_id, min(event_time) AS event_time FROM uploads GROUP BY upload_id),
s AS (SELECT DISTINCT ON (t.ticket_id, t.upload_id) {processed_select('t')}, a.event_time
      FROM tickets t LEFT JOIN a ON a.upload_id = t.upload_id WHERE t.ticket_id IS NOT NULL),
c AS (SELECT *, row({_STATE}) AS content FROM s),
l AS (SELECT *, row_number() OVER w AS place, lag(content) OVER w AS previous FROM c
      WINDOW w AS (PARTITION BY ticket_id ORDER BY event_time IS NOT NULL, event_time, upload_id))
SELECT {', '.join(PROCESSED_COLUMNS)}, CAST(row_number() OVER v AS INT) AS version,
       event_time AS valid_from, lead(event_time) OVER v AS valid_to
FROM l WHERE place = 1 OR content IS DISTINCT FROM previous
WINDOW v AS (PARTITION BY ticket_id ORDER BY place)"""
