"""Upload notifications of the landing bucket: which keys trigger work and which version is current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING_PREFIX = "raw/"
CREATED = "ObjectCreated:"
REMOVED = "ObjectRemoved:"


def distinct_notifications(uploads: DataFrame) -> DataFrame:
    """One row per upload_id; a notification delivered twice arrives as identical rows."""
    return uploads.dropDuplicates(["upload_id"])


def landing_notifications(uploads: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Notifications that must start a processing run: keys under the landing prefix, once each.

    The prefix is compared as delivered (case-sensitive); the extension is not checked, so the
    folder marker and non-CSV keys under the prefix are kept.
    """
    hits = uploads.where(F.col("object_key").startswith(prefix))
    return distinct_notifications(hits).select("upload_id", "event_time", "event_name", "object_key")


def key_versions(uploads: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Per landing key: writes, deletions, and the upload that is its current version.

    The latest notification of a key has the greatest sequencer (fixed-width hex, so text order is
    numeric order), then the later event time, then the larger upload_id.
    """
    notes = distinct_notifications(uploads.where(F.col("object_key").startswith(prefix)))
    order = F.struct("sequencer", "event_time", "upload_id")
    out = notes.groupBy("object_key").agg(
        F.count_if(F.col("event_name").startswith(CREATED)).alias("n_created"),
        F.count_if(F.col("event_name").startswith(REMOVED)).alias("n_deleted"),
        F.max_by(F.struct("upload_id", "event_name"), order).alias("_latest"),
    )
    deleted = F.col("_latest.event_name").startswith(REMOVED)
    return out.select(
        "object_key",
        "n_created",
        "n_deleted",
        F.when(~deleted, F.col("_latest.upload_id")).alias("current_upload_id"),
        deleted.alias("deleted"),
    )


def reference_check(tickets: DataFrame, uploads: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Per upload_id referenced by ticket rows: row count and whether it is a known landing file."""
    counts = tickets.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    notes = distinct_notifications(uploads).select(
        "upload_id", "object_key", "event_name", F.lit(True).alias("_known")
    )
    joined = counts.join(notes, "upload_id", "left")
    landing = F.coalesce(
        F.col("object_key").startswith(prefix) & F.col("event_name").startswith(CREATED), F.lit(False)
    )
    return joined.select(
        "upload_id",
        "rows",
        F.coalesce(F.col("_known"), F.lit(False)).alias("has_notification"),
        "object_key",
        landing.alias("landing"),
    )
