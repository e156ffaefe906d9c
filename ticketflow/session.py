"""Session helpers: the shared working folder and the input tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketflow.schema import LANDING_LINES_SCHEMA, TICKET_MESSAGES_SCHEMA, TICKETS_SCHEMA, UPLOADS_SCHEMA

_DECLARED = {
    "tickets": TICKETS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "ticket_messages": TICKET_MESSAGES_SCHEMA,
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`, with the declared schema for the ticket tables."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = _DECLARED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Jobs write their outputs, states and lineage cuts below it, never to a machine-local folder.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ticketflow/{name}-{uuid.uuid4().hex[:12]}"
