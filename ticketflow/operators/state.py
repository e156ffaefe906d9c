"""Ticket state across exports: arrival order, latest state per ticket, keyed merges.

A ticket is exported again in later files with a newer state. The latest state of a ticket is its
row from the upload whose notification arrived last. All reductions here are hash aggregations with
map-side partial aggregation (`max_by` / `min` / `max`), so a ticket or upload holding a large share
of the rows is pre-reduced on every mapper before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.pipeline import process_tickets
from ticketflow.rules import DOCUMENTED, Rules
from ticketflow.schema import LONG_TEXT_COLUMNS, PROCESSED_COLUMNS, TICKET_COLUMNS, TICKETS_SCHEMA

#: The export columns that each derived column is computed from.
_SOURCES = {
    "is_resolved": ("status",),
    "sla_breached": ("sla_plan", "resolution_time_hours"),
    "sentiment_score": ("customer_sentiment",),
    "csat_bucket": ("csat_score",),
    "resolution_speed": ("resolution_time_hours",),
}


def upload_arrivals(uploads: DataFrame) -> DataFrame:
    """One row per upload_id with its notification time; repeated deliveries count once."""
    return uploads.groupBy("upload_id").agg(F.min("event_time").alias("event_time"))


def with_arrival(tickets: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach the notification time of each row's upload (null when there is none).

    The upload side holds one row per upload. AQE turns the join into a broadcast only when that
    side measures under the broadcast threshold at run time, and splits a skewed upload partition
    otherwise.
    """
    return tickets.join(upload_arrivals(uploads), "upload_id", "left")


def arrival_key(event_time: str = "event_time", upload_id: str = "upload_id") -> Column:
    """Sort key of stream order: uploads without notification first, then time, then upload_id."""
    return F.struct(
        F.col(event_time).isNotNull().alias("known"),
        F.col(event_time).alias("t"),
        F.col(upload_id).alias("u"),
    )


def latest_rows(
    rows: DataFrame,
    key: str | Sequence[str],
    order: Column,
    columns: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Reduce `rows` to the row with the greatest `order` per `key`, keeping `columns` in order."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or rows.columns) if c not in keys]
    reduced = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_latest"),
        *extra_aggs,
    )
    extra = [c for c in reduced.columns if c not in keys and c != "_latest"]
    return reduced.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols], *extra)


def latest_raw_tickets(
    tickets: DataFrame,
    uploads: DataFrame,
    columns: Sequence[str] | None = None,
    with_seen: bool = False,
) -> DataFrame:
    """The latest raw row of each non-null ticket_id.

    `columns` names the ticket columns to keep, by default all but the long texts; the others are
    never read. With `with_seen`, also first_seen / last_seen (earliest and latest notification time
    of uploads holding the ticket) and n_versions (distinct uploads holding it).
    """
    columns = list(columns or (c for c in TICKET_COLUMNS if c not in LONG_TEXT_COLUMNS))
    rows = with_arrival(tickets.where(F.col("ticket_id").isNotNull()), uploads)
    extra = []
    if with_seen:
        extra = [
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct("upload_id").alias("n_versions"),
        ]
    # Rows of one upload may differ; a hash of the kept columns breaks such ties the same way on
    # every run.
    order = F.struct(arrival_key(), F.xxhash64(*columns).alias("h"))
    out = latest_rows(rows, "ticket_id", order, columns, extra)
    return out.select(*columns, *[c for c in out.columns if c not in columns])


def current_ticket_state(
    tickets: DataFrame,
    uploads: DataFrame,
    rules: Rules = DOCUMENTED,
    with_seen: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Latest state per ticket, processed by the pipeline rules.

    Processing runs after the reduction, on one row per ticket instead of every export. `columns`
    names the processed columns to return, long texts included; only the export columns that they
    are computed from are read and shuffled.
    """
    wanted = list(columns or (c for c in PROCESSED_COLUMNS if c not in rules.drop_columns))
    needed = {source for c in wanted for source in _SOURCES.get(c, (c,))}
    latest = latest_raw_tickets(tickets, uploads, [c for c in TICKET_COLUMNS if c in needed], with_seen)
    # The rules name every column; those that nobody wants are constants, which the optimizer drops.
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TICKETS_SCHEMA if f.name not in latest.columns}
    processed = process_tickets(latest.withColumns(absent), replace(rules, drop_columns=()))
    seen = [c for c in ("first_seen", "last_seen", "n_versions") if c in latest.columns]
    return processed.select(*wanted, *seen)


def merge_latest(
    current: DataFrame | None,
    updates: DataFrame,
    key: str,
    order: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Upsert `updates` into `current`: per key the row with the greatest `order` wins.

    Applying the same updates again changes nothing, and applying a set of files at once equals
    applying them one at a time in `order`, because the winner only depends on the order key.
    Stored and new rows are reduced together, in one shuffle: looking up which stored rows have
    updates would shuffle the stored table too, or gather all updated keys on the driver.
    """
    rows = updates if current is None else current.select(*columns).unionByName(updates.select(*columns))
    return latest_rows(rows, key, order, columns)
