"""Streaming jobs over ticket exports and upload notifications that remember what they have seen.

Exports arrive file by file. Results that depend on which export of a ticket came first or last are kept
in tables by ticket (`ticketflow.operators.keyed_table`): every micro-batch is merged into them, in the
order in which its files were announced. Merging a batch again changes nothing, so a restarted query
neither loses nor repeats anything, and the results that readers see by name are right after every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow.functions import parse_exact_timestamp
from ticketflow.operators.keyed_table import KeyedTable, Summary, insert_first, upsert_files, upsert_latest
from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.publish import publish
from ticketflow.rules import DOCUMENTED, Rules
from ticketflow.sources.landing import LANDING_PREFIX


def merge_batches(rows: DataFrame, merge: Callable[[DataFrame], None], checkpoint_dir: str) -> StreamingQuery:
    """Hand every micro-batch of what is available now to `merge`.

    A batch that was not finished before a stop is handed over again, so `merge` must bear repetition.
    """
    return (
        rows.writeStream.foreachBatch(lambda batch, batch_id: merge(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def breach_alerts(
    spark: SparkSession, rows: DataFrame, uploads: DataFrame, alerts_dir: str, checkpoint_dir: str, rules: Rules = DOCUMENTED
) -> StreamingQuery:
    """Add one alert per ticket to the table under `alerts_dir`: its first row that breaches its SLA."""
    alerts = KeyedTable(spark, alerts_dir, "ticket_id")
    columns = ["ticket_id", "upload_id", "sla_plan", "resolution_time_hours"]

    def merge(batch: DataFrame) -> None:
        breaches = process_tickets(batch, rules).where("sla_breached = 1")
        insert_first(alerts, breaches.select(*columns), uploads)

    return merge_batches(rows, merge, checkpoint_dir)


def hourly_volume(
    spark: SparkSession, rows: DataFrame, uploads: DataFrame, name: str, root: str, checkpoint_dir: str, rules: Rules = DOCUMENTED
) -> StreamingQuery:
    """Keep the published table `name` at the number of new tickets per hour of creation.

    A ticket counts once, in the hour given by its first export, however late that arrives; tickets
    whose first export has no creation time are left out.
    """
    hour = F.date_trunc("hour", "created_at").alias("window_start")
    seen = KeyedTable(spark, f"{root}/first-seen", "ticket_id", summary=Summary([hour], [F.count(F.lit(1)).alias("tickets")]))
    created = parse_exact_timestamp(F.col("created_at"), rules.timestamp_format).alias("created_at")

    def merge(batch: DataFrame) -> None:
        insert_first(seen, batch.select("ticket_id", "upload_id", created), uploads)
        counts = seen.read_summary()
        if counts is not None:
            totals = counts.where("window_start IS NOT NULL").groupBy("window_start")
            publish(totals.agg(F.sum("tickets").alias("tickets")), name, f"{root}/published")

    return merge_batches(rows, merge, checkpoint_dir)


def status_board(
    spark: SparkSession, rows: DataFrame, uploads: DataFrame, name: str, root: str, checkpoint_dir: str, rules: Rules = DOCUMENTED
) -> StreamingQuery:
    """Keep the published table `name` at the tickets, breaches and oldest creation per priority and status.

    Each ticket counts with its latest export and moves between groups as its state changes.
    """
    measures = [
        F.count(F.lit(1)).alias("tickets"), F.sum("sla_breached").alias("breached"), F.min("created_at").alias("oldest_created")
    ]
    states = KeyedTable(spark, f"{root}/states", "ticket_id", summary=Summary(["priority", "status"], measures))
    columns = ["ticket_id", "upload_id", "priority", "status", "sla_breached", "created_at"]

    def merge(batch: DataFrame) -> None:
        upsert_latest(states, process_tickets(batch, rules).select(*columns), uploads, columns)
        groups = states.read_summary()
        if groups is not None:
            board = groups.groupBy("priority", "status").agg(
                F.sum("tickets").alias("tickets"), F.sum("breached").alias("breached"), F.min("oldest_created").alias("oldest_created")
            )
            publish(board, name, f"{root}/published")

    return merge_batches(rows, merge, checkpoint_dir)


def row_digest(columns: Sequence[str]):
    """SHA-256 (32 bytes) of a row's canonical JSON; nulls are written out, NaN equals NaN."""
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(body, 256))


def dedupe_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows equal to an earlier row in every column; state keeps a 32-byte digest per row."""
    keyed = rows.withColumn("_digest", row_digest(columns))
    return keyed.dropDuplicates(["_digest"]).select(*columns)


def landing_triggers(notifications: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Notifications under the landing prefix, each upload_id once across the stream's life."""
    hits = notifications.where(F.col("object_key").startswith(prefix))
    return hits.dropDuplicates(["upload_id"]).select("upload_id", "event_time", "event_name", "object_key")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let new streams keep what they remember in RocksDB, so that it may outgrow the executors' memory.

    A stream that is started again stays with the store that its checkpoint names.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Each batch saves its changes only, and all stores of an executor share one bounded memory.
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    spark.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")


def append_to(df: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append a stream to a Parquet folder of its own, processing what is available now."""
    keep_state_on_disk(df.sparkSession)
    return (
        df.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def upsert_stream(
    spark: SparkSession, rows: DataFrame, uploads: DataFrame, state_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Keep the table of current ticket states under `state_dir` up to date, merging each micro-batch.

    Each batch is merged like a batch upsert: files already applied are skipped, and later arrivals win
    regardless of batching.
    """
    return merge_batches(rows, lambda batch: upsert_files(spark, state_dir, batch, uploads), checkpoint_dir)
