"""Reports over every processed ticket row, and profiles of the raw export.

All are grouped aggregations: Spark pre-aggregates on each mapper, so a group that holds a large
share of the rows costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions import blank, title_case
from ticketflow.plans.etl import processed_rows
from ticketflow.plans.reference_sql import PROCESSED_ROWS_SQL, duck_title
from ticketflow.rules import DOCUMENTED
from ticketflow.schema import CATEGORY_COLUMNS
from ticketflow.session import table


def sla_by_plan(processed: DataFrame) -> DataFrame:
    """Tickets, resolved tickets and SLA breaches per cleaned plan."""
    return processed.groupBy("sla_plan").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_resolved").cast("bigint").alias("resolved"),
        F.sum("sla_breached").cast("bigint").alias("breached"),
    )


def sentiment_by_area(processed: DataFrame) -> DataFrame:
    return processed.groupBy("product_area").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def csat_by_segment(processed: DataFrame) -> DataFrame:
    return processed.groupBy("customer_segment", "csat_bucket").agg(
        F.count(F.lit(1)).alias("tickets")
    )


def speed_by_region(processed: DataFrame) -> DataFrame:
    """Tickets per region and speed band, and mean hours of tickets with real hours (not 0, not NaN)."""
    hours = F.col("resolution_time_hours")
    real = F.when((hours != 0) & ~F.isnan(hours), hours)
    return processed.groupBy("region", "resolution_speed").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg(real).alias("avg_hours"),
    )


def report_sla_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return sla_by_plan(processed_rows(spark, root))


def report_sentiment_by_area(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_by_area(processed_rows(spark, root))


def report_csat_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return csat_by_segment(processed_rows(spark, root))


def report_speed_by_region(spark: SparkSession, root: str) -> DataFrame:
    return speed_by_region(processed_rows(spark, root))


def exact_copies(df: DataFrame) -> DataFrame:
    """One row per group of identical rows (nulls and NaN equal themselves) with its size.

    A task holds all its different rows in memory, and a well compressed file has more of them than fit.
    So the rows are first dealt out in even parts, which also keeps the copies of one row spread.
    """
    return df.hint("rebalance").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def exact_duplicate_removal(spark: SparkSession, root: str) -> DataFrame:
    return exact_copies(table(spark, root, "tickets"))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, blank texts and NaN values of every column, in one pass over the data."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        blanks = F.lit(None).cast("bigint")
        nans = F.lit(None).cast("bigint")
        if types[c] == "string":
            aggs.append(F.count_if(blank(col)).alias(f"_b{i}"))
            blanks = F.col(f"_b{i}")
        if types[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(col)).alias(f"_x{i}"))
            nans = F.col(f"_x{i}")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                blanks.alias("blanks"),
                nans.alias("nans"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(table(spark, root, "tickets"))


def category_inventory(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Every raw spelling of each categorical column, its cleaned value and its frequency.

    Rows are unpivoted to (column, value) pairs and counted; partial aggregation collapses the
    pairs on each mapper, so the shuffle carries one row per distinct spelling per task.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    ).alias("p")
    counted = df.select(pairs).select("p.*").groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    fill_region = DOCUMENTED.fill_value("region")
    cleaned = title_case(F.col("raw_value"))
    cleaned = F.when(
        (F.col("column_name") == "region") & F.col("raw_value").isNull(), F.lit(fill_region)
    ).otherwise(cleaned)
    return counted.select("column_name", "raw_value", cleaned.alias("cleaned_value"), "rows")


def category_value_inventory(spark: SparkSession, root: str) -> DataFrame:
    return category_inventory(table(spark, root, "tickets"))


def plan_mismatches(df: DataFrame) -> DataFrame:
    """Customers whose rows name two or more distinct plans (trimmed, lower-cased, blanks ignored)."""
    plan = F.lower(F.regexp_replace(F.col("sla_plan"), r"^\s+|\s+$", ""))
    rows = df.select("customer_id", plan.alias("plan")).where(
        F.col("plan").isNotNull() & (F.col("plan") != "")
    )
    out = rows.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("plan")).alias("plans"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.size("plans") >= 2)


def plan_mismatch_customers(spark: SparkSession, root: str) -> DataFrame:
    return plan_mismatches(table(spark, root, "tickets"))


def heavy_customers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least `share` of all rows, with their row counts.

    Counting is an exact partial aggregation, so the estimate carries no error; only the total is
    brought to the driver, as one number.
    """
    total = df.count()
    counts = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def heavy_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return heavy_customers(table(spark, root, "tickets").select("customer_id"))



# Reference SQL (DuckDB) over the input tables registered as views.
SLA_BY_PLAN_SQL = f"""
SELECT sla_plan, count(*) AS tickets, CAST(sum(is_resolved) AS BIGINT) AS resolved,
       CAST(sum(sla_breached) AS BIGINT) AS breached
FROM ({PROCESSED_ROWS_SQL}) GROUP BY sla_plan"""
SENTIMENT_BY_AREA_SQL = f"""
SELECT product_area, count(*) AS tickets, avg(sentiment_score) AS avg_sentiment
FROM ({PROCESSED_ROWS_SQL}) GROUP BY product_area"""
CSAT_BY_SEGMENT_SQL = f"""
SELECT customer_segment, csat_bucket, count(*) AS tickets
FROM ({PROCESSED_ROWS_SQL}) GROUP BY customer_segment, csat_bucket"""
SPEED_BY_REGION_SQL = f"""
SELECT region, resolution_speed, count(*) AS tickets,
       avg(CASE WHEN resolution_time_hours <> 0 AND NOT isnan(resolution_time_hours)
                THEN resolution_time_hours END) AS avg_hours
FROM ({PROCESSED_ROWS_SQL}) GROUP BY region, resolution_speed"""
EXACT_COPIES_SQL = "SELECT *, count(*) AS n_copies FROM tickets GROUP BY ALL"
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (
        f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) AS blanks, "
        if c not in ("resolution_time_hours", "reopened", "csat_score", "upload_id")
        else "CAST(NULL AS BIGINT) AS blanks, "
    )
    + (
        f"count(*) FILTER (WHERE isnan({c})) AS nans "
        if c == "resolution_time_hours"
        else "CAST(NULL AS BIGINT) AS nans "
    )
    + "FROM tickets"
    for c in (
        "ticket_id", "created_at", "priority", "status", "channel", "customer_id",
        "customer_segment", "sla_plan", "region", "product_area", "issue_type", "platform",
        "resolution_time_hours", "reopened", "resolution_summary", "csat_score",
        "customer_sentiment", "initial_message", "agent_first_reply", "assigned_agent", "upload_id",
    )
)
CATEGORY_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, "
    + (
        f"{duck_title(f'coalesce({c}, {chr(39)}Unknown{chr(39)})')}"
        if c == "region"
        else duck_title(c)
    )
    + f" AS cleaned_value, count(*) AS rows FROM tickets GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)
PLAN_MISMATCHES_SQL = """
SELECT customer_id, list_sort(list_distinct(list(plan))) AS plans, count(*) AS rows
FROM (SELECT customer_id, lower(regexp_replace(sla_plan, '^\\s+|\\s+$', '', 'g')) AS plan FROM tickets)
WHERE plan IS NOT NULL AND plan <> ''
GROUP BY customer_id HAVING count(DISTINCT plan) >= 2"""
HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS DOUBLE) AS est_rows FROM tickets
WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM tickets)"""
