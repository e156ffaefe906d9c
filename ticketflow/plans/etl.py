"""Batch ETL jobs: process the export, publish Parquet, register it, and read it back.

Jobs take the folder holding the input tables and write below the shared folder named by
`spark.checkpoint.dir`, one fresh folder per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions import blank, parse_exact_timestamp
from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.publish import publish, switch_table
from ticketflow.plans.reference_sql import PROCESSED_ROWS_SQL
from ticketflow.rules import DOCUMENTED, LITERAL, Rules
from ticketflow.session import run_dir, table
from ticketflow.sources.catalog import drop_entry
from ticketflow.sources.files import export_result, read_processed, read_result, write_in_order, write_parquet

PROCESSED_TABLE = "processed_tickets"
#: Files of a dataset laid out by creation time.
TIME_FILES = 64


def use_utc(spark: SparkSession) -> None:
    """Creation times carry no zone; they are read and reported in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def processed_rows(spark: SparkSession, root: str, rules: Rules = DOCUMENTED) -> DataFrame:
    """Processed rows of every ticket row, read with the declared schema."""
    use_utc(spark)
    return process_tickets(table(spark, root, "tickets"), rules)


def run_batch(
    spark: SparkSession,
    source: DataFrame,
    out: str,
    rules: Rules = DOCUMENTED,
    table_name: str = PROCESSED_TABLE,
) -> DataFrame:
    """Process `source`, write it as a Parquet dataset at `out` (a new folder), and register it."""
    write_parquet(process_tickets(source, rules), out)
    return switch_table(spark, table_name, out)


def tickets_etl_batch(spark: SparkSession, root: str) -> DataFrame:
    """The processed ticket table under the documented rules, published and registered."""
    use_utc(spark)
    return run_batch(spark, table(spark, root, "tickets"), run_dir(spark, "processed"))


def tickets_etl_literal(spark: SparkSession, root: str) -> DataFrame:
    """The processed table with the historical sentiment and CSAT behaviour."""
    use_utc(spark)
    return run_batch(
        spark,
        table(spark, root, "tickets"),
        run_dir(spark, "processed-literal"),
        LITERAL,
        "processed_tickets_literal",
    )


def run_snapshot(
    spark: SparkSession,
    source: DataFrame,
    upload_ids: Sequence[int],
    out: str,
    rules: Rules = DOCUMENTED,
    mode: str = "errorifexists",
) -> DataFrame:
    """Process only the rows of the named files and write them to `out`.

    The file filter is pushed into the Parquet scan; an empty set yields an empty table with the
    processed columns. `mode="overwrite"` replaces an earlier snapshot in `out`.
    """
    rows = source.where(F.col("upload_id").isin([int(u) for u in upload_ids]))
    write_parquet(process_tickets(rows, rules), out, mode=mode)
    return spark.read.parquet(out)


def snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the two earliest files (smallest upload ids) after an earlier full run."""
    use_utc(spark)
    tickets = table(spark, root, "tickets")
    out = run_dir(spark, "snapshot")
    run_snapshot(spark, tickets, [], out)
    ids = [r[0] for r in tickets.select("upload_id").distinct().orderBy("upload_id").limit(2).collect()]
    # The second run replaces the snapshot this job wrote a moment ago.
    return run_snapshot(spark, tickets, ids, out, mode="overwrite")


def landing_trigger(uploads: DataFrame, upload_id: int, prefix: str = "raw/") -> bool:
    """True when some notification of `upload_id` names a key under the landing prefix."""
    hit = uploads.where((F.col("upload_id") == upload_id) & F.col("object_key").startswith(prefix))
    return bool(hit.limit(1).count())


def snapshot_for_upload(
    spark: SparkSession,
    tickets: DataFrame,
    uploads: DataFrame,
    upload_id: int,
    name: str,
    root: str,
    rules: Rules = DOCUMENTED,
) -> bool:
    """Handle one upload notification: publish the processed rows of its file alone.

    Notifications outside the landing prefix change nothing. Publishing switches the table only
    after the write succeeded. Returns whether a run happened.
    """
    if not landing_trigger(uploads, upload_id):
        return False
    rows = tickets.where(F.col("upload_id") == int(upload_id))
    publish(process_tickets(rows, rules), name, root)
    return True


def upload_triggered_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the notification of the earliest landing file twice, after one that is not landing."""
    use_utc(spark)
    tickets = table(spark, root, "tickets")
    uploads = table(spark, root, "uploads")
    name = "processed_tickets_snapshot"
    out = run_dir(spark, "published")
    drop_entry(spark, name)
    other = uploads.where(~F.col("object_key").startswith("raw/")).agg(F.min("upload_id")).first()[0]
    if other is not None:
        snapshot_for_upload(spark, tickets, uploads, other, name, out)
    target = tickets.agg(F.min("upload_id")).first()[0]
    if target is not None:
        for _ in range(2):
            snapshot_for_upload(spark, tickets, uploads, target, name, out)
    if not spark.catalog.tableExists(name):
        return process_tickets(tickets.limit(0))
    return spark.table(name)


def gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the processed table, gated on the expected row count of the source."""
    use_utc(spark)
    tickets = table(spark, root, "tickets")
    expected = tickets.count()
    name = "processed_tickets_published"
    done = publish(process_tickets(tickets), name, run_dir(spark, "published"), expected)
    return spark.table(done.table)


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the earliest file's rows, then all rows, to one folder; the second write replaces the first."""
    processed = processed_rows(spark, root)
    out = run_dir(spark, "overwrite")
    first = processed.where(
        F.col("upload_id") == table(spark, root, "tickets").agg(F.min("upload_id")).first()[0]
    )
    write_parquet(first, out)
    # The second write replaces the folder this job wrote a moment ago.
    write_parquet(processed, out, mode="overwrite")
    return spark.read.parquet(out)


def parquet_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows written with one folder per cleaned region, read back in processed order."""
    processed = processed_rows(spark, root)
    out = run_dir(spark, "partitioned")
    write_parquet(processed, out, partition_by=["region"])
    back = spark.read.schema(processed.schema).parquet(out)
    # Cleaned regions are never null; an empty one has the folder name of null.
    return back.withColumn("region", F.coalesce("region", F.lit(""))).select(*processed.columns)


def scan_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows created in [2025-01-01, 2025-04-01), from files laid out by creation time."""
    out = run_dir(spark, "processed")
    write_in_order(processed_rows(spark, root), out, "created_at", TIME_FILES)
    return read_processed(spark, out, start="2025-01-01 00:00:00", end="2025-04-01 00:00:00")


def compact_by_time(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Replace the files behind the published table `name` by few files laid out by creation time.

    Readers see the old files until all rows have been written anew. Returns the rows per month of
    creation, and all rows of the files that a read of that month cannot skip.
    """
    before = spark.table(name)
    layout = partial(write_in_order, column="created_at", files=TIME_FILES)
    publish(before, name, root, before.count(), layout)
    month = F.to_date(F.date_trunc("month", "created_at"))
    rows = spark.table(name).where("created_at IS NOT NULL").groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    files = spark.table(name).groupBy(F.input_file_name()).agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    touched = files.where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"), "rows"
    )
    return rows.join(touched.groupBy("month").agg(F.sum("rows").alias("rows_read")), "month")


def scan_region(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows of regions 'Emea' and 'Unknown', read from a region-partitioned dataset."""
    processed = processed_rows(spark, root)
    out = run_dir(spark, "partitioned")
    write_parquet(processed, out, partition_by=["region"])
    back = spark.read.schema(processed.schema).parquet(out).where(
        F.col("region").isin(["Emea", "Unknown"])
    )
    return back.select(*processed.columns)


def result_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the SLA-by-plan report as CSV into a new results folder and read it back."""
    from ticketflow.plans.reports import sla_by_plan

    report = sla_by_plan(processed_rows(spark, root))
    out = f"{run_dir(spark, 'results')}/sla_by_plan"
    export_result(report, out)
    return read_result(spark, out, report.schema)


def catalog_processed(spark: SparkSession, root: str) -> DataFrame:
    """Columns a reader of the registered processed table sees, with the table's row count."""
    use_utc(spark)
    tickets_etl = run_batch(spark, table(spark, root, "tickets"), run_dir(spark, "processed"))
    fields = tickets_etl.schema.fields
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "ordinal int, column_name string, data_type string",
    )
    cols.createOrReplaceTempView("_processed_columns")
    return spark.sql(
        f"SELECT ordinal, column_name, data_type, (SELECT count(*) FROM {PROCESSED_TABLE}) AS rows "
        "FROM _processed_columns"
    )


def validation_reasons(df: DataFrame, rules: Rules = DOCUMENTED) -> DataFrame:
    """Flag each raw row with the codes of the required-field rules it breaks, in fixed order."""
    ts = parse_exact_timestamp(F.col("created_at"), rules.timestamp_format)
    hours = F.col("resolution_time_hours")
    csat = F.col("csat_score")
    checks = [
        ("missing_id", F.col("ticket_id").isNull() | blank(F.col("ticket_id"))),
        ("bad_created_at", ts.isNull()),
        ("csat_out_of_range", csat.isNotNull() & ((csat < 1) | (csat > 5))),
        ("bad_hours", F.isnan(hours) | (hours < 0)),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def quarantine_split(
    df: DataFrame,
    processed_out: str,
    quarantine_out: str,
    rules: Rules = DOCUMENTED,
) -> None:
    """Valid rows go on to the processed dataset; failing rows, with reasons, to quarantine."""
    flagged = validation_reasons(df, rules)
    write_parquet(process_tickets(flagged.where("valid").drop("reasons", "valid"), rules), processed_out)
    write_parquet(flagged.where("NOT valid").drop("valid"), quarantine_out)


def ticket_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reasons of every raw ticket row, after routing rows to their tables."""
    use_utc(spark)
    tickets = table(spark, root, "tickets")
    base = run_dir(spark, "validation")
    quarantine_split(tickets, f"{base}/processed", f"{base}/quarantine")
    return validation_reasons(tickets).select("ticket_id", "upload_id", "valid", "reasons")


# Reference SQL (DuckDB) over the input tables registered as views.
TICKETS_ETL_BATCH_SQL = PROCESSED_ROWS_SQL
GATED_PUBLISH_SQL = PROCESSED_ROWS_SQL
PARQUET_OVERWRITE_SQL = PROCESSED_ROWS_SQL
PARQUET_PARTITIONED_SQL = PROCESSED_ROWS_SQL
TICKETS_ETL_LITERAL_SQL = f"""
SELECT * REPLACE (
  CASE customer_sentiment WHEN 'Very_Negative' THEN -2 WHEN 'Negative' THEN -1
       WHEN 'Neutral' THEN 0 WHEN 'Positive' THEN 1 WHEN 'Very_Positive' THEN 2 ELSE 0 END
       AS sentiment_score,
  CASE WHEN csat_score <= 2 THEN 'Detractor' WHEN csat_score = 3 THEN 'Neutral' ELSE 'Promoter' END
       AS csat_bucket)
FROM ({PROCESSED_ROWS_SQL})"""
SNAPSHOT_RUN_SQL = f"""
SELECT * FROM ({PROCESSED_ROWS_SQL})
WHERE upload_id IN (SELECT DISTINCT upload_id FROM tickets ORDER BY upload_id LIMIT 2)"""
UPLOAD_TRIGGERED_SNAPSHOT_SQL = f"""
SELECT * FROM ({PROCESSED_ROWS_SQL}) WHERE upload_id = (SELECT min(upload_id) FROM tickets)"""
SCAN_TIME_RANGE_SQL = f"""
SELECT * FROM ({PROCESSED_ROWS_SQL})
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at < TIMESTAMP '2025-04-01 00:00:00'"""
SCAN_REGION_SQL = f"SELECT * FROM ({PROCESSED_ROWS_SQL}) WHERE region IN ('Emea', 'Unknown')"
TICKET_VALIDATION_QUARANTINE_SQL = """
SELECT ticket_id, upload_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT ticket_id, upload_id, list_filter([
    CASE WHEN ticket_id IS NULL OR regexp_matches(ticket_id, '^\\s*$') THEN 'missing_id' END,
    CASE WHEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_created_at' END,
    CASE WHEN csat_score IS NOT NULL AND (csat_score < 1 OR csat_score > 5)
         THEN 'csat_out_of_range' END,
    CASE WHEN isnan(resolution_time_hours) OR resolution_time_hours < 0 THEN 'bad_hours' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM tickets)"""
