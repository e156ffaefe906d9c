"""Jobs over the latest state of each ticket and over the history of its exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.functions import parse_exact_timestamp, title_case
from ticketflow.operators.state import (
    arrival_key,
    current_ticket_state as build_state,
    latest_raw_tickets,
    upload_arrivals,
    with_arrival,
)
from ticketflow.operators.keyed_table import current_state, upsert_files
from ticketflow.operators.pipeline import process_tickets
from ticketflow.operators.prefix import running_sum
from ticketflow.operators.publish import publish
from ticketflow.operators.windows import flag_recent_predecessor, trailing_daily
from ticketflow.plans.etl import use_utc
from ticketflow.plans.reference_sql import (
    CURRENT_STATE_SQL,
    LATEST_RAW_SQL,
    PROCESSED_ROWS_SQL,
    duck_title,
)
from ticketflow.rules import DOCUMENTED
from ticketflow.session import run_dir, table
from ticketflow.sources.landing import key_versions

_MICROS_PER_HOUR = 3_600_000_000.0


def state_of(
    spark: SparkSession, root: str, columns: Sequence[str] | None = None, with_seen: bool = False
) -> DataFrame:
    """The latest state of each ticket; only what the named `columns` need is read."""
    use_utc(spark)
    return build_state(
        table(spark, root, "tickets"), table(spark, root, "uploads"), with_seen=with_seen, columns=columns
    )


def current_ticket_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest processed row per ticket with first/last notification time and version count."""
    return state_of(spark, root, with_seen=True)


def _valid_csat() -> F.Column:
    return F.col("csat_score").between(1, 5)


def nps_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter style score per channel from surveyed CSAT scores (1..5)."""
    s = state_of(spark, root, ["channel", "csat_score"])
    csat = F.col("csat_score")
    out = s.groupBy("channel").agg(
        F.count_if(_valid_csat()).alias("surveyed"),
        F.count_if(csat.isin(4, 5)).alias("promoters"),
        F.count_if(csat.isin(1, 2)).alias("detractors"),
    )
    nps = F.when(
        F.col("surveyed") > 0,
        F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("surveyed"),
    )
    return out.withColumn("nps", nps)


def agent_workload(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["assigned_agent", "is_resolved", "sla_breached", "csat_score"]).where(F.col("assigned_agent").isNotNull())
    return s.groupBy("assigned_agent").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_resolved").cast("bigint").alias("resolved"),
        F.sum("sla_breached").cast("bigint").alias("breached"),
        F.avg(F.when(_valid_csat(), F.col("csat_score"))).alias("avg_csat"),
    )


def repeat_contact_7d(spark: SparkSession, root: str) -> DataFrame:
    """Share of each customer's tickets opened within 168 hours after another of theirs."""
    s = state_of(spark, root, ["customer_id", "ticket_id", "created_at"]).where(F.col("created_at").isNotNull())
    # Both sides of the predecessor search read these three columns; compute them once.
    s = s.checkpoint()
    flagged = flag_recent_predecessor(s, "customer_id", "created_at", "ticket_id", 168, "repeat")
    out = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("repeat").alias("repeat_tickets"),
    )
    return out.withColumn("repeat_rate", F.col("repeat_tickets") / F.col("tickets"))


def customer_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k customers with most tickets; the limit is the report itself.

    `orderBy().limit()` plans as a per-partition top-k merged once, never a full sort.
    """
    s = state_of(spark, root, ["customer_id"])
    counts = s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets"))
    top = counts.orderBy(F.col("tickets").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("tickets").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "tickets")


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer ticket count, activity span, most frequent segment and plan, breaches, sentiment."""
    s = state_of(spark, root, ["customer_id", "created_at", "customer_segment", "sla_plan", "sla_breached", "sentiment_score"])
    return s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.mode("customer_segment", True).alias("segment"),
        F.mode("sla_plan", True).alias("plan"),
        F.sum("sla_breached").cast("bigint").alias("breached"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def slowest_tickets_per_priority(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k slowest tickets per priority.

    The rank filter becomes a partial per-group limit applied before the shuffle, so each task
    sends at most k rows per priority.
    """
    s = state_of(spark, root, ["priority", "ticket_id", "resolution_time_hours"]).where(~F.isnan("resolution_time_hours"))
    w = Window.partitionBy("priority").orderBy(
        F.col("resolution_time_hours").desc(), F.col("ticket_id").asc()
    )
    ranked = s.select(
        "priority", "ticket_id", "resolution_time_hours", F.row_number().over(w).alias("rank")
    ).where(F.col("rank") <= k)
    return ranked.select(
        "priority", F.col("rank").cast("int").alias("rank"), "ticket_id", "resolution_time_hours"
    )


def hour_of_week_load(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["created_at"]).where(F.col("created_at").isNotNull())
    return s.groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("day_of_week"),
        F.hour("created_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("tickets"))


def sentiment_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and mean sentiment over the seven creation dates ending on each active date."""
    s = state_of(spark, root, ["created_at", "sentiment_score"]).where(F.col("created_at").isNotNull())
    daily = s.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").cast("bigint").alias("score")
    )
    rolled = trailing_daily(daily, "created_date", ["n", "score"], 7)
    return rolled.select(
        "created_date",
        F.col("n").alias("tickets_7d"),
        (F.col("score") / F.col("n")).alias("avg_sentiment_7d"),
    )


def message_text_profile(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["channel", "initial_message"])
    msg = F.col("initial_message")
    chars = F.char_length(msg)
    return s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(msg.isNull() | (chars == 0)).alias("empty"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("int").alias("max_chars"),
        F.count_if(F.coalesce(msg.contains("\n"), F.lit(False))).alias("multiline"),
    )


def daily_ticket_volume(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["created_at", "is_resolved", "sla_breached"]).where(F.col("created_at").isNotNull())
    return s.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_resolved").cast("bigint").alias("resolved"),
        F.sum("sla_breached").cast("bigint").alias("breached"),
    )


def monthly_sla_trend(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["created_at", "sla_plan", "sla_breached"]).where(F.col("created_at").isNotNull())
    out = s.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "sla_plan").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("sla_breached").cast("bigint").alias("breached"),
    )
    return out.withColumn("breach_rate", F.col("breached") / F.col("tickets"))


def breach_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and breaches for all eight groupings of plan, region and channel."""
    s = state_of(spark, root, ["sla_plan", "region", "channel", "sla_breached"])
    # The cube copies each row eight times, so it gets counts instead of tickets.
    counts = s.groupBy("sla_plan", "region", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sla_breached").alias("late")
    )
    return counts.cube("sla_plan", "region", "channel").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n").cast("bigint").alias("tickets"),
        F.sum("late").cast("bigint").alias("breached"),
    )


def reopen_rate_by_area(spark: SparkSession, root: str) -> DataFrame:
    s = state_of(spark, root, ["product_area", "reopened"])
    out = s.groupBy("product_area").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("reopened") == 1).alias("reopened"),
    )
    return out.withColumn("reopen_rate", F.col("reopened") / F.col("tickets"))


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: resolved tickets, those that no export shows as reopened, and their share."""
    ever = table(spark, root, "tickets").groupBy("ticket_id").agg(F.max("reopened").alias("ever_reopened"))
    s = state_of(spark, root, ["ticket_id", "channel", "is_resolved"]).where(F.col("is_resolved") == 1).join(ever, "ticket_id", "left")
    out = s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.count_if(F.coalesce(F.col("ever_reopened"), F.lit(0)) != 1).alias("first_contact"),
    )
    return out.withColumn("fcr_rate", F.col("first_contact") / F.col("resolved"))


def csat_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per resolution-speed band: tickets, surveyed tickets (CSAT 1..5) and their mean score."""
    s = state_of(spark, root, ["resolution_speed", "csat_score"])
    return s.groupBy("resolution_speed").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(_valid_csat()).alias("surveyed"),
        F.avg(F.when(_valid_csat(), F.col("csat_score"))).alias("avg_csat"),
    )


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of real resolution hours per plan (rank error 1e-4)."""
    s = state_of(spark, root, ["sla_plan", "resolution_time_hours"])
    h = F.col("resolution_time_hours")
    s = s.where((h > 0) & ~F.isnan(h))
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], 10000)
    out = s.groupBy("sla_plan").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "sla_plan", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per creation month, by HyperLogLog++ with 1% relative standard error."""
    s = state_of(spark, root, ["created_at", "customer_id"]).where(F.col("created_at").isNotNull())
    return s.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_est")
    )


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket: parsed creation time of its latest row, first notification time, delay in hours."""
    use_utc(spark)
    latest = latest_raw_tickets(
        table(spark, root, "tickets"), table(spark, root, "uploads"), ["created_at", "channel"], with_seen=True
    )
    created = parse_exact_timestamp(F.col("created_at"), DOCUMENTED.timestamp_format)
    out = latest.select(
        "ticket_id",
        created.alias("created_at"),
        "first_seen",
        title_case(F.col("channel")).alias("channel"),
    )
    delay = (F.unix_micros("first_seen") - F.unix_micros("created_at")) / F.lit(_MICROS_PER_HOUR)
    return out.withColumn("delay_hours", delay)


def arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    return arrival_delays(spark, root).select("ticket_id", "created_at", "first_seen", "delay_hours")


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    d = arrival_delays(spark, root).where(F.col("delay_hours").isNotNull())
    q = F.percentile_approx("delay_hours", [0.5, 0.95], 10000)
    out = d.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def daily_open_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Tickets open at the end of each day between the first and last opening date.

    A ticket opens at the creation time of its latest row and closes at the first notification of
    an upload showing it resolved or closed. Openings and closings become +1 / -1 per day; the
    day table is bounded by the calendar span, so its running sum is cheap.
    """
    use_utc(spark)
    tickets = table(spark, root, "tickets").where(F.col("ticket_id").isNotNull())
    uploads = table(spark, root, "uploads")
    latest = latest_raw_tickets(tickets, uploads, ["created_at"])
    opened = latest.select(
        "ticket_id",
        F.to_date(parse_exact_timestamp(F.col("created_at"), DOCUMENTED.timestamp_format)).alias("opened"),
    ).where(F.col("opened").isNotNull())
    status = title_case(F.col("status"))
    closes = (
        with_arrival(tickets.select("ticket_id", "upload_id", "status"), uploads)
        .where(status.isin("Resolved", "Closed"))
        .groupBy("ticket_id")
        .agg(F.to_date(F.min("event_time")).alias("closed"))
    )
    spans = opened.join(closes, "ticket_id", "left")
    # A ticket closed on or before its opening day is never open at the end of a day.
    spans = spans.where(F.col("closed").isNull() | (F.col("closed") > F.col("opened")))
    deltas = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("opened").alias("day"), F.lit(1).alias("d")),
                F.when(
                    F.col("closed") > F.col("opened"),
                    F.struct(F.col("closed").alias("day"), F.lit(-1).alias("d")),
                ),
            )
        ).alias("e")
    ).where(F.col("e").isNotNull()).select("e.*")
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    bounds = opened.agg(F.min("opened").alias("lo"), F.max("opened").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # A closing is only counted after its opening, so no closing falls before the first day.
    daily = days.join(per_day, "day", "left").select(
        F.lit(0).alias("_all"),
        F.datediff("day", F.lit("1970-01-01")).alias("_n"),
        "day",
        F.coalesce("d", F.lit(0)).cast("long").alias("d"),
    )
    # Chunked running sum: no window holds every day in one task.
    running = running_sum(daily, "_all", "_n", "d", "open_tickets", chunk_size=64)
    return running.select("day", F.col("open_tickets").cast("bigint").alias("open_tickets"))


def ticket_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions between consecutive exports (distinct uploads) of each ticket.

    Rows are first reduced to one per (ticket, upload), so a ticket's window holds at most one
    row per file that exported it.
    """
    tickets = table(spark, root, "tickets").where(F.col("ticket_id").isNotNull())
    per_upload = tickets.groupBy("ticket_id", "upload_id").agg(
        F.first(title_case(F.col("status"))).alias("status")
    )
    ordered = with_arrival(per_upload, table(spark, root, "uploads"))
    w = Window.partitionBy("ticket_id").orderBy(arrival_key())
    pairs = ordered.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def current_files_processed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the processed rows of files that are still their key's current version.

    The table `current_file_tickets` moves to a new version without the rows of replaced or deleted files.
    """
    use_utc(spark)
    current = key_versions(table(spark, root, "uploads")).where(
        F.col("current_upload_id").isNotNull()
    ).select(F.col("current_upload_id").alias("upload_id"))
    tickets = table(spark, root, "tickets")
    rows = tickets.join(current, "upload_id", "left_semi").select(*tickets.columns)
    published = publish(process_tickets(rows), "current_file_tickets", run_dir(spark, "current-file-tickets"))
    return spark.read.parquet(published.path)


def ticket_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge files in arrival order: first the earlier half, then everything (a resumed run)."""
    use_utc(spark)
    tickets = table(spark, root, "tickets")
    uploads = table(spark, root, "uploads")
    state_dir = run_dir(spark, "ticket-state")
    arrivals = upload_arrivals(uploads)
    split = arrivals.select(F.percentile_approx("event_time", 0.5)).first()[0]
    if split is not None:
        early = tickets.join(arrivals.where(F.col("event_time") <= F.lit(split)), "upload_id", "left_semi")
        upsert_files(spark, state_dir, early, uploads)
    upsert_files(spark, state_dir, tickets, uploads)
    upsert_files(spark, state_dir, tickets, uploads)
    return current_state(spark, state_dir)


# Reference SQL (DuckDB) over the input tables registered as views.
_S = f"({CURRENT_STATE_SQL})"
CURRENT_TICKET_STATE_SQL = CURRENT_STATE_SQL
NPS_BY_CHANNEL_SQL = f"""
SELECT channel, surveyed, promoters, detractors,
       CASE WHEN surveyed > 0 THEN 100.0 * (promoters - detractors) / surveyed END AS nps
FROM (SELECT channel, count(*) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS surveyed,
             count(*) FILTER (WHERE csat_score IN (4, 5)) AS promoters,
             count(*) FILTER (WHERE csat_score IN (1, 2)) AS detractors
      FROM {_S} GROUP BY channel)"""
AGENT_WORKLOAD_SQL = f"""
SELECT assigned_agent, count(*) AS tickets, CAST(sum(is_resolved) AS BIGINT) AS resolved,
       CAST(sum(sla_breached) AS BIGINT) AS breached,
       avg(CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END) AS avg_csat
FROM {_S} WHERE assigned_agent IS NOT NULL GROUP BY assigned_agent"""
REPEAT_CONTACT_SQL = f"""
SELECT customer_id, count(*) AS tickets, count(*) FILTER (WHERE rep) AS repeat_tickets,
       count(*) FILTER (WHERE rep) / count(*) AS repeat_rate
FROM (SELECT customer_id,
             coalesce(epoch_us(created_at) - epoch_us(lag(created_at) OVER (
               PARTITION BY customer_id ORDER BY created_at, ticket_id)) <= 168 * 3600000000, false) AS rep
      FROM {_S} WHERE created_at IS NOT NULL)
GROUP BY customer_id"""
CUSTOMER_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, customer_id) AS INT) AS rank, customer_id, tickets
FROM (SELECT customer_id, count(*) AS tickets FROM {_S} GROUP BY customer_id)
ORDER BY tickets DESC, customer_id LIMIT 20"""
CUSTOMER_SUMMARY_SQL = f"""
WITH s AS {_S},
seg AS (SELECT customer_id, arg_min(customer_segment, (-n, customer_segment)) AS segment FROM
        (SELECT customer_id, customer_segment, count(*) AS n FROM s
         WHERE customer_segment IS NOT NULL GROUP BY ALL) GROUP BY customer_id),
pl AS (SELECT customer_id, arg_min(sla_plan, (-n, sla_plan)) AS plan FROM
       (SELECT customer_id, sla_plan, count(*) AS n FROM s WHERE sla_plan IS NOT NULL GROUP BY ALL)
       GROUP BY customer_id)
SELECT customer_id, count(*) AS tickets, min(created_at) AS first_created,
       max(created_at) AS last_created, any_value(seg.segment) AS segment, any_value(pl.plan) AS plan,
       CAST(sum(sla_breached) AS BIGINT) AS breached, avg(sentiment_score) AS avg_sentiment
FROM s LEFT JOIN seg USING (customer_id) LEFT JOIN pl USING (customer_id)
GROUP BY customer_id"""
SLOWEST_TICKETS_SQL = f"""
SELECT priority, CAST(rank AS INT) AS rank, ticket_id, resolution_time_hours FROM (
  SELECT priority, ticket_id, resolution_time_hours,
         row_number() OVER (PARTITION BY priority ORDER BY resolution_time_hours DESC, ticket_id) AS rank
  FROM {_S} WHERE NOT isnan(resolution_time_hours)) WHERE rank <= 5"""
HOUR_OF_WEEK_SQL = f"""
SELECT CAST(isodow(created_at) AS INT) AS day_of_week, CAST(hour(created_at) AS INT) AS hour,
       count(*) AS tickets
FROM {_S} WHERE created_at IS NOT NULL GROUP BY ALL"""
SENTIMENT_ROLLING_SQL = f"""
WITH d AS (SELECT CAST(created_at AS DATE) AS created_date, count(*) AS n, sum(sentiment_score) AS s
           FROM {_S} WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT a.created_date, CAST(sum(b.n) AS BIGINT) AS tickets_7d, sum(b.s) / sum(b.n) AS avg_sentiment_7d
FROM d a JOIN d b ON b.created_date BETWEEN a.created_date - 6 AND a.created_date
GROUP BY a.created_date"""
MESSAGE_TEXT_PROFILE_SQL = f"""
SELECT {duck_title('channel')} AS channel, count(*) AS tickets,
       count(*) FILTER (WHERE initial_message IS NULL OR length(initial_message) = 0) AS empty,
       avg(length(initial_message)) AS avg_chars, CAST(max(length(initial_message)) AS INT) AS max_chars,
       count(*) FILTER (WHERE contains(initial_message, chr(10))) AS multiline
FROM ({LATEST_RAW_SQL}) GROUP BY 1"""
DAILY_TICKET_VOLUME_SQL = f"""
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS tickets,
       CAST(sum(is_resolved) AS BIGINT) AS resolved, CAST(sum(sla_breached) AS BIGINT) AS breached
FROM {_S} WHERE created_at IS NOT NULL GROUP BY 1"""
MONTHLY_SLA_TREND_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sla_plan, count(*) AS tickets,
       CAST(sum(sla_breached) AS BIGINT) AS breached, sum(sla_breached) / count(*) AS breach_rate
FROM {_S} WHERE created_at IS NOT NULL GROUP BY ALL"""
BREACH_RATE_CUBE_SQL = f"""
SELECT sla_plan, region, channel, CAST(grouping(sla_plan, region, channel) AS INT) AS grouping_level,
       count(*) AS tickets, CAST(sum(sla_breached) AS BIGINT) AS breached
FROM {_S} GROUP BY CUBE (sla_plan, region, channel)"""
REOPEN_RATE_SQL = f"""
SELECT product_area, count(*) AS tickets, count(*) FILTER (WHERE reopened = 1) AS reopened,
       count(*) FILTER (WHERE reopened = 1) / count(*) AS reopen_rate
FROM {_S} GROUP BY product_area"""
APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_est
FROM {_S} WHERE created_at IS NOT NULL GROUP BY 1"""
ARRIVAL_DELAY_SQL = f"""
SELECT ticket_id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at, first_seen,
       (epoch_us(first_seen) - epoch_us(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S'))) / 3600000000.0
         AS delay_hours
FROM ({LATEST_RAW_SQL})"""
DAILY_OPEN_BACKLOG_SQL = f"""
WITH o AS (SELECT ticket_id, CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS opened
           FROM ({LATEST_RAW_SQL})),
c AS (SELECT t.ticket_id, CAST(min(a.event_time) AS DATE) AS closed
      FROM tickets t JOIN uploads a USING (upload_id)
      WHERE {duck_title('t.status')} IN ('Resolved', 'Closed') AND t.ticket_id IS NOT NULL
      GROUP BY 1),
sp AS (SELECT o.opened, c.closed FROM o LEFT JOIN c USING (ticket_id) WHERE o.opened IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY)) AS DATE) AS day
         FROM sp)
SELECT day, count(sp.opened) AS open_tickets
FROM days LEFT JOIN sp ON sp.opened <= days.day AND (sp.closed IS NULL OR sp.closed > days.day)
GROUP BY day"""
TICKET_VERSION_CHANGES_SQL = f"""
WITH a AS (SELECT upload_id, min(event_time) AS event_time FROM uploads GROUP BY upload_id),
pu AS (SELECT ticket_id, upload_id, any_value({duck_title('status')}) AS status
       FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id, upload_id),
o AS (SELECT pu.*, lag(status) OVER w AS from_status, row_number() OVER w AS n
      FROM pu LEFT JOIN a USING (upload_id)
      WINDOW w AS (PARTITION BY ticket_id ORDER BY a.event_time IS NOT NULL, a.event_time, upload_id))
SELECT from_status, status AS to_status, count(*) AS transitions FROM o WHERE n > 1 GROUP BY ALL"""
CURRENT_FILES_PROCESSED_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM uploads WHERE starts_with(object_key, 'raw/')),
l AS (SELECT object_key, arg_max(struct_pack(u := upload_id, e := event_name),
                                 (sequencer, event_time, upload_id)) AS x
      FROM n GROUP BY object_key)
SELECT * FROM ({PROCESSED_ROWS_SQL})
WHERE upload_id IN (SELECT x.u FROM l WHERE NOT starts_with(x.e, 'ObjectRemoved:'))"""
TICKET_STATE_UPSERT_SQL = f"SELECT * EXCLUDE (first_seen, last_seen, n_versions) FROM {_S}"
FIRST_CONTACT_RESOLUTION_SQL = f"""
SELECT channel, count(*) AS resolved, count(*) FILTER (WHERE coalesce(ever, 0) <> 1) AS first_contact,
       count(*) FILTER (WHERE coalesce(ever, 0) <> 1) / count(*) AS fcr_rate
FROM (SELECT * FROM {_S}) s LEFT JOIN (SELECT ticket_id, max(reopened) AS ever FROM tickets GROUP BY 1) e USING (ticket_id)
WHERE is_resolved = 1 GROUP BY channel"""
CSAT_BY_SPEED_SQL = f"""
SELECT resolution_speed, count(*) AS tickets, count(*) FILTER (WHERE csat_score BETWEEN 1 AND 5) AS surveyed,
       avg(CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END) AS avg_csat
FROM {_S} GROUP BY resolution_speed"""
