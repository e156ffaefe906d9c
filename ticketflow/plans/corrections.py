"""Corrections of published data: erasing customers, and undoing faulty exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.publish import publish
from ticketflow.operators.state import current_ticket_state, upload_arrivals
from ticketflow.plans.etl import PROCESSED_TABLE, use_utc
from ticketflow.session import run_dir, table
from ticketflow.sources import csv_text
from ticketflow.sources.files import write_parquet

STATES_TABLE = "ticket_states"


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def landing_owners(lines: DataFrame) -> DataFrame:
    """The customer and ticket of every landing record, with the first and last line it takes up."""
    fields = csv_text.records(lines).withColumn("fields", csv_text.split_fields(F.col("record")))
    return fields.join(csv_text.headers(lines), "upload_id").select(
        "upload_id",
        "first_line",
        "last_line",
        *csv_text.bind_by_name(F.col("fields"), F.col("header"), ["customer_id", "ticket_id"]),
    )


def erase(
    tickets: DataFrame, lines: DataFrame, messages: DataFrame, owners: DataFrame, customers: DataFrame, out: str
) -> DataFrame:
    """Write the three tables below `out` without the rows of `customers`, and return the log of removals.

    `owners` are the landing records' customers as `landing_owners` finds them, and `customers` has
    one column customer_id, compared exactly. With a customer's tickets go the lines of their landing
    records and the messages of both. Line numbers stay, so erased lines leave gaps.
    The log counts the rows erased and kept per table and upload; messages belong to no upload.
    Every task gets the list of customers, so the tickets with their long texts are not shuffled.
    """
    customers = customers.distinct()
    records = _stored(owners.join(customers, "customer_id", "left_semi"), f"{out}/erased_records")
    own_tickets = tickets.join(customers, "customer_id", "left_semi").select("ticket_id")
    erased_keys = {
        "tickets": customers,
        "landing_lines": records.select("upload_id", F.explode(F.sequence("first_line", "last_line")).alias("line_no")),
        "ticket_messages": own_tickets.union(records.select("ticket_id")).distinct(),
    }
    counts = []
    for name, rows in {"tickets": tickets, "landing_lines": lines, "ticket_messages": messages}.items():
        keys = F.broadcast(erased_keys[name]) if name == "tickets" else erased_keys[name]
        kept = _stored(rows.join(keys, keys.columns, "left_anti").select(*rows.columns), f"{out}/{name}.parquet")
        upload = F.col("upload_id") if "upload_id" in rows.columns else F.lit(None).cast("long")
        for side, part in ((0, rows), (1, kept)):
            counts.append(part.groupBy(upload.alias("upload_id")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), "upload_id", F.lit(side).alias("side"), "n"
            ))
    both = counts[0]
    for more in counts[1:]:
        both = both.union(more)
    after = F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("n"))), F.lit(0))
    before = F.sum(F.when(F.col("side") == 0, F.col("n")))
    log = both.groupBy("table_name", "upload_id").agg((before - after).alias("erased"), after.alias("kept"))
    return _stored(log.where("erased > 0"), f"{out}/erasure_log")


def erase_customers(spark: SparkSession, root: str, id_suffix: str = "7", out: str | None = None) -> DataFrame:
    """Erase the customers whose id ends in `id_suffix` from exports, landing text, messages and the processed table.

    The tables without them are written below `out`, by default a new folder, from which later runs
    can read them. The processed table is published anew before the log is returned.
    """
    use_utc(spark)
    out = out or run_dir(spark, "erasure")
    tickets, lines = table(spark, root, "tickets"), table(spark, root, "landing_lines")
    owners = _stored(landing_owners(lines), f"{run_dir(spark, 'landing-owners')}")
    ids = tickets.select("customer_id").union(owners.select("customer_id"))
    customers = ids.where(F.endswith("customer_id", F.lit(id_suffix)))
    log = erase(tickets, lines, table(spark, root, "ticket_messages"), owners, customers, out)
    publish(process_tickets(table(spark, out, "tickets")), PROCESSED_TABLE, f"{out}/processed")
    return log


def roll_back_exports(
    spark: SparkSession, name: str, tickets: DataFrame, uploads: DataFrame, faulty: DataFrame, out: str
) -> DataFrame:
    """Correct the published table `name` of current ticket states as if the `faulty` uploads never came.

    Only tickets that a faulty upload holds are computed again, from their other exports. The table
    moves to its corrected version in one step. Returns a log with one row per such ticket: it was
    'removed' (no other export holds it), 'restored' to an earlier state, or 'kept'.
    """
    faulty = faulty.select("upload_id").distinct()
    known = tickets.where(F.col("ticket_id").isNotNull())
    touched = _stored(known.join(faulty, "upload_id", "left_semi").select("ticket_id").distinct(), f"{out}/touched")
    good = known.join(faulty, "upload_id", "left_anti").join(touched, "ticket_id", "left_semi")
    restored = _stored(current_ticket_state(good, uploads), f"{out}/restored")

    before = spark.table(name)
    was_faulty = before.select("ticket_id", "upload_id").join(faulty, "upload_id", "left_semi")
    was_faulty = was_faulty.select("ticket_id", F.lit(True).alias("was_faulty"))
    now = restored.select("ticket_id", "upload_id", F.lit(True).alias("found"))
    action = F.when(F.col("found").isNull(), "removed").when(F.col("was_faulty"), "restored").otherwise("kept")
    log = touched.join(now, "ticket_id", "left").join(was_faulty, "ticket_id", "left")
    log = _stored(log.select("ticket_id", action.alias("action"), "upload_id"), f"{out}/log")

    untouched = before.join(touched, "ticket_id", "left_anti")
    publish(untouched.unionByName(restored), name, f"{out}/states")
    return log


def bad_export_rollback(
    spark: SparkSession, root: str, start: str = "2025-06-01 00:00:00", end: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Undo the exports notified from `start` to before `end` (UTC) in the table `ticket_states`."""
    use_utc(spark)
    tickets, uploads = table(spark, root, "tickets"), table(spark, root, "uploads")
    publish(current_ticket_state(tickets, uploads), STATES_TABLE, run_dir(spark, "ticket-states"))
    time = F.col("event_time")
    faulty = upload_arrivals(uploads).where((time >= F.lit(start).cast("timestamp")) & (time < F.lit(end).cast("timestamp")))
    return roll_back_exports(spark, STATES_TABLE, tickets, uploads, faulty, run_dir(spark, "rollback"))


# Reference SQL (DuckDB) over the input tables registered as views.
ROLLBACK_SQL = """
WITH a AS (SELECT upload_id, min(event_time)::TIMESTAMP AS t FROM uploads GROUP BY upload_id),
r AS (SELECT k.ticket_id, k.upload_id, a.t,
             coalesce(a.t >= TIMESTAMP '2025-06-01' AND a.t < TIMESTAMP '2025-07-01', false) AS faulty
      FROM tickets k LEFT JOIN a USING (upload_id) WHERE k.ticket_id IS NOT NULL),
s AS (SELECT ticket_id, arg_max(faulty, (t IS NOT NULL, coalesce(t, TIMESTAMP '1970-01-01'), upload_id)) AS was_faulty,
             arg_max(upload_id, (t IS NOT NULL, coalesce(t, TIMESTAMP '1970-01-01'), upload_id))
               FILTER (WHERE NOT faulty) AS upload_id
      FROM r GROUP BY ticket_id HAVING bool_or(faulty))
SELECT ticket_id, CASE WHEN upload_id IS NULL THEN 'removed' WHEN was_faulty THEN 'restored' ELSE 'kept' END AS action,
       upload_id FROM s"""
