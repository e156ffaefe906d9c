"""Service reports: response and waiting times, deadlines, overrun limits, time to resolution, issue surges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.operators.joins import split_join
from ticketflow.operators.prefix import running_sum
from ticketflow.operators.publish import publish
from ticketflow.plans.reference_sql import CURRENT_STATE_SQL
from ticketflow.plans.state import state_of
from ticketflow.session import run_dir, table
from ticketflow.sources.catalog import query
from ticketflow.sources.files import export_result, read_result

FINISHED = ("Resolved", "Closed")
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _finished() -> Column:
    return F.coalesce(F.col("status").isin(*FINISHED), F.lit(False))


def _hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_HOUR))


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) of an integer column per group, without holding a group in one task.

    Equal values are counted first; a chunked running sum of the counts then finds the middle ones.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_sum(counts, group, value, "_n", "_upto", chunk_size=_MICROS_PER_HOUR)
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("_size"))
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    before = F.col("_upto") - F.col("_n")
    middle = placed.join(sizes, group).where((F.col("_upto") >= low) & (before < high))
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def first_replies(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """(ticket_id, replied_at): the first agent reply not dated before the ticket's creation."""
    replies = messages.where((F.col("kind") == "agent_reply") & F.col("sent_at").isNotNull())
    after = split_join(replies.select("ticket_id", "sent_at"), tickets.select("ticket_id", "created_at"), ["ticket_id"])
    return (
        after.where(F.col("sent_at") >= F.col("created_at")).groupBy("ticket_id").agg(F.min("sent_at").alias("replied_at"))
    )


def ticket_first_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and priority: tickets, those with an agent reply, mean and median hours to the first one."""
    tickets = state_of(spark, root, ["ticket_id", "created_at", "channel", "priority"])
    # Both the search for replies and the report read the tickets.
    tickets = tickets.where(F.col("created_at").isNotNull()).checkpoint()
    replies = first_replies(tickets, table(spark, root, "ticket_messages"))
    # A struct is never null itself, so null channels and priorities join like others.
    timed = tickets.join(replies, "ticket_id", "left").select(
        F.struct("channel", "priority").alias("line"),
        (F.unix_micros("replied_at") - F.unix_micros("created_at")).alias("micros"),
    ).checkpoint()
    means = timed.groupBy("line").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("micros").alias("replied"), F.avg("micros").alias("mean")
    )
    medians = exact_medians(timed.where(F.col("micros").isNotNull()), "line", "micros")
    return means.join(medians, "line", "left").select(
        "line.channel",
        "line.priority",
        "tickets",
        "replied",
        (F.col("mean") / _MICROS_PER_HOUR).alias("avg_hours"),
        (F.col("median") / _MICROS_PER_HOUR).alias("median_hours"),
    )


def waiting_tickets(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Of `tickets`, those whose customer waits for an agent: since when, and how many messages."""
    sent = messages.where(F.col("ticket_id").isNotNull() & F.col("sent_at").isNotNull())
    replied = sent.where(F.col("kind") == "agent_reply").groupBy("ticket_id").agg(F.max("sent_at").alias("replied_at"))
    asked = sent.where(F.col("kind") == "customer_message").dropDuplicates(["message_id"]).select("ticket_id", "sent_at")
    open_questions = (
        split_join(asked, replied, ["ticket_id"], "left")
        .where(F.col("replied_at").isNull() | (F.col("sent_at") > F.col("replied_at")))
        .groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("unanswered"), F.min("sent_at").alias("asked_at"))
    )
    joined = tickets.join(replied, "ticket_id", "left").join(open_questions, "ticket_id", "left")
    never = F.col("replied_at").isNull()
    return joined.where(never | F.col("unanswered").isNotNull()).select(
        "ticket_id",
        "priority",
        "assigned_agent",
        F.when(never, F.col("created_at")).otherwise(F.col("asked_at")).alias("waiting_since"),
        F.coalesce("unanswered", F.lit(0)).cast("long").alias("unanswered"),
    )


def awaiting_reply_queue(spark: SparkSession, root: str) -> DataFrame:
    """The work queue: unfinished tickets without an agent's answer to the customer's last messages."""
    tickets = state_of(spark, root, ["ticket_id", "created_at", "priority", "status", "assigned_agent"])
    return waiting_tickets(tickets.where(~_finished()), table(spark, root, "ticket_messages"))


OVERRUN_REPORT = """
SELECT p.plan_name, t.issue_type, count(*) AS tickets,
       count_if(t.resolution_time_hours > p.limit_hours) AS over_limit,
       avg(t.resolution_time_hours - p.limit_hours) FILTER (
         WHERE t.resolution_time_hours > p.limit_hours AND NOT isnan(t.resolution_time_hours)) AS avg_hours_over,
       max(t.resolution_time_hours - p.limit_hours) FILTER (
         WHERE t.resolution_time_hours > p.limit_hours AND NOT isnan(t.resolution_time_hours)) AS max_hours_over
FROM current_tickets t JOIN sla_plans p ON t.sla_plan = p.plan_name
GROUP BY p.plan_name, t.issue_type"""


def sla_overrun_report(spark: SparkSession, root: str) -> DataFrame:
    """How far tickets ran past their plan's limit, by SQL over the tables `current_tickets` and `sla_plans`.

    The report is saved as a CSV result and read back.
    """
    publish(state_of(spark, root), "current_tickets", run_dir(spark, "current-tickets"))
    publish(table(spark, root, "sla_plans"), "sla_plans", run_dir(spark, "sla-plans"))
    report = query(spark, OVERRUN_REPORT)
    out = f"{run_dir(spark, 'results')}/sla_overrun"
    export_result(report, out)
    return read_result(spark, out, report.schema)


def survival_curve(durations: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per priority from (priority, hours, finished), hours above 0.

    Equal durations are counted first, and the running sums are cut into chunks of one hour, so no
    task holds all durations of a priority.
    """
    counts = durations.groupBy(F.struct("priority").alias("line"), "hours").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("finished")
    )
    # From the longest duration down, the running count is the number still at risk.
    at_risk = running_sum(counts.withColumn("_down", -F.col("hours")), "line", "_down", "n", "at_risk", 1)
    steps = at_risk.where("finished > 0").withColumn(
        "log_share", F.coalesce(F.log1p(-F.col("finished") / F.col("at_risk")), F.lit(0.0))
    )
    summed = running_sum(steps, "line", "hours", "log_share", "log_open", 1)
    share = F.when(F.col("finished") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp("log_open"))
    return summed.select("line.priority", "hours", "at_risk", "finished", share.alias("share_open"))


def time_to_resolution_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of tickets still open after any number of hours; unfinished tickets count while seen."""
    tickets = state_of(
        spark, root, ["priority", "status", "created_at", "resolution_time_hours"], with_seen=True
    )
    lasted = F.when(_finished(), F.col("resolution_time_hours")).otherwise(_hours_between("created_at", "last_seen"))
    durations = tickets.select("priority", lasted.alias("hours"), _finished().alias("finished"))
    # The running sums read the durations several times.
    return survival_curve(durations.where((F.col("hours") > 0) & ~F.isnan("hours")).checkpoint())


def _sums_of_gap(before: Column, message: Column) -> list[Column]:
    """Sums of what the time between two messages adds: waiting for the agent, for the customer, answers."""
    gap = message["at"] - before["at"]
    parts = {
        "agent": F.when(~before["reply"], gap),
        "customer": F.when(before["reply"], gap),
        "answers": F.when(~before["reply"] & message["reply"], 1),
    }
    return [F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in parts.items()]


def waiting_times(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per ticket with messages: hours spent waiting for the agent and for the customer, and answers.

    A ticket waits for the agent from its creation and after every customer message, and for the
    customer after every agent reply. The messages of each day are added up first. One row per day
    is then enough to bridge the time between days, however many messages a ticket has.
    """
    sent = messages.where(F.col("kind").isin("agent_reply", "customer_message")).dropDuplicates(["message_id"])
    sent = split_join(
        sent.select("ticket_id", "message_id", "sent_at", "kind"), tickets.select("ticket_id", "created_at"), ["ticket_id"]
    ).where(F.col("sent_at") >= F.col("created_at"))
    at = F.unix_micros("sent_at")
    rows = sent.select(
        "ticket_id",
        F.unix_micros("created_at").alias("created"),
        F.floor(at / _MICROS_PER_DAY).alias("day"),
        F.struct(at.alias("at"), "message_id", (F.col("kind") == "agent_reply").alias("reply")).alias("message"),
    )
    earlier = F.lag("message").over(Window.partitionBy("ticket_id", "day").orderBy("message"))
    days = rows.withColumn("before", earlier).groupBy("ticket_id", "created", "day").agg(
        F.min("message").alias("first"), F.max("message").alias("last"), *_sums_of_gap(F.col("before"), F.col("message"))
    )
    creation = F.struct(
        F.col("created").alias("at"), F.lit(None).cast("long").alias("message_id"), F.lit(False).alias("reply")
    )
    day_before = F.lag("last").over(Window.partitionBy("ticket_id").orderBy("day"))
    bridged = days.withColumn("before", F.coalesce(day_before, creation))
    agent, customer, answers = _sums_of_gap(F.col("before"), F.col("first"))
    return bridged.groupBy("ticket_id").agg(
        ((F.sum("agent") + agent) / _MICROS_PER_HOUR).alias("agent_hours"),
        ((F.sum("customer") + customer) / _MICROS_PER_HOUR).alias("customer_hours"),
        (F.sum("answers") + answers).alias("answers"),
    )


def ticket_wait_split(spark: SparkSession, root: str) -> DataFrame:
    """What holds tickets up: the hours each waited for the agent and for the customer."""
    return waiting_times(state_of(spark, root, ["ticket_id", "created_at"]), table(spark, root, "ticket_messages"))


def open_sla_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished tickets with the time by which their plan wants them resolved, overdue ones included.

    The hours left count from the latest upload notification, the time up to which tickets are known.
    """
    tickets = state_of(spark, root, ["ticket_id", "created_at", "priority", "status", "sla_plan", "assigned_agent"])
    limits = table(spark, root, "sla_plans").where(F.col("limit_hours").isNotNull())
    now = table(spark, root, "uploads").agg(F.max(F.unix_micros("event_time"))).first()[0]
    due = F.unix_micros("created_at") + F.round(F.col("limit_hours") * _MICROS_PER_HOUR).cast("long")
    planned = tickets.where(~_finished()).join(limits, F.col("sla_plan") == F.col("plan_name"))
    return planned.where(F.col("created_at").isNotNull()).select(
        "ticket_id",
        "priority",
        "sla_plan",
        "assigned_agent",
        F.timestamp_micros(due).alias("due_at"),
        ((due - F.lit(now).cast("long")) / _MICROS_PER_HOUR).alias("hours_left"),
    )


def surges(daily: DataFrame, history_days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days of (issue_type, created_date, tickets) with far more tickets than the days before let expect.

    Counts of independent tickets spread by about the square root of their mean, so a surge exceeds the
    mean of the last `history_days` days by `deviations` times that. Days with less history are left
    out. An issue type has one row per day, so its window stays small whatever the number of tickets.
    """
    first = daily.agg(F.min("created_date")).first()[0]
    day = F.unix_date("created_date")
    past = Window.partitionBy("issue_type").orderBy(day).rangeBetween(-history_days, -1)
    expected = F.coalesce(F.sum("tickets").over(past), F.lit(0)) / F.lit(float(history_days))
    return daily.withColumn("expected", expected).where(
        (F.col("tickets") > F.col("expected") + deviations * F.sqrt(F.col("expected") + 1))
        & (F.col("created_date") >= F.date_add(F.lit(first).cast("date"), history_days))
    )


def issue_surges(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an issue type gets far more tickets than in the four weeks before."""
    tickets = state_of(spark, root, ["issue_type", "created_at"]).where(F.col("created_at").isNotNull())
    # Spellings of one issue differ in case, underscores and outer blanks.
    issue = F.trim(F.translate(F.lower("issue_type"), "_", " "))
    counted = tickets.select(issue.alias("issue_type"), F.to_date("created_at").alias("created_date")).where("issue_type != ''")
    daily = counted.groupBy("issue_type", "created_date").agg(F.count(F.lit(1)).alias("tickets"))
    return surges(daily.checkpoint())


# Reference SQL (DuckDB) over the input tables registered as views.
FIRST_RESPONSE_SQL = f"""
WITH t AS ({CURRENT_STATE_SQL}),
r AS (SELECT t.ticket_id, t.channel, t.priority,
             date_diff('microsecond', t.created_at, min(m.sent_at)::TIMESTAMP) / 3600000000.0 AS h
      FROM t LEFT JOIN ticket_messages m
        ON m.ticket_id = t.ticket_id AND m.kind = 'agent_reply' AND m.sent_at::TIMESTAMP >= t.created_at
      WHERE t.created_at IS NOT NULL GROUP BY t.ticket_id, t.channel, t.priority, t.created_at)
SELECT channel, priority, count(*) AS tickets, count(h) AS replied, avg(h) AS avg_hours, median(h) AS median_hours
FROM r GROUP BY channel, priority"""
AWAITING_REPLY_SQL = f"""
WITH t AS ({CURRENT_STATE_SQL}),
m AS (SELECT DISTINCT message_id, ticket_id, sent_at::TIMESTAMP AS sent_at, kind FROM ticket_messages
      WHERE sent_at IS NOT NULL AND kind IN ('agent_reply', 'customer_message')),
l AS (SELECT ticket_id, max(sent_at) AS replied_at FROM m WHERE kind = 'agent_reply' GROUP BY ticket_id)
SELECT t.ticket_id, t.priority, t.assigned_agent,
       CASE WHEN any_value(l.replied_at) IS NULL THEN t.created_at ELSE min(m.sent_at) END AS waiting_since,
       count(m.message_id) AS unanswered
FROM t LEFT JOIN l USING (ticket_id)
LEFT JOIN m ON m.ticket_id = t.ticket_id AND m.kind = 'customer_message'
           AND (l.replied_at IS NULL OR m.sent_at > l.replied_at)
WHERE t.status IS NULL OR t.status NOT IN ('Resolved', 'Closed')
GROUP BY t.ticket_id, t.priority, t.assigned_agent, t.created_at
HAVING any_value(l.replied_at) IS NULL OR count(m.message_id) > 0"""
SLA_OVERRUN_SQL = f"""
WITH t AS (SELECT issue_type, sla_plan, resolution_time_hours AS h FROM ({CURRENT_STATE_SQL})),
o AS (SELECT p.plan_name, t.issue_type, coalesce(h > limit_hours, false) AS late,
             CASE WHEN h > limit_hours AND NOT isnan(h) THEN h - limit_hours END AS hours_over
      FROM t JOIN sla_plans p ON p.plan_name = t.sla_plan)
SELECT plan_name, issue_type, count(*) AS tickets, count(*) FILTER (WHERE late) AS over_limit,
       avg(hours_over) AS avg_hours_over, max(hours_over) AS max_hours_over
FROM o GROUP BY plan_name, issue_type"""
TIME_TO_RESOLUTION_SQL = f"""
WITH t AS (SELECT priority, coalesce(status IN ('Resolved', 'Closed'), false) AS finished,
                  CASE WHEN coalesce(status IN ('Resolved', 'Closed'), false) THEN resolution_time_hours
                       ELSE date_diff('microsecond', created_at, last_seen::TIMESTAMP) / 3600000000.0 END AS hours
           FROM ({CURRENT_STATE_SQL})),
c AS (SELECT priority, hours, count(*) AS n, count(*) FILTER (WHERE finished) AS finished
      FROM t WHERE hours > 0 AND NOT isnan(hours) GROUP BY priority, hours),
r AS (SELECT *, sum(n) OVER (PARTITION BY priority ORDER BY hours DESC) AS at_risk FROM c)
SELECT priority, hours, CAST(at_risk AS BIGINT) AS at_risk, finished,
       product(1 - finished / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS share_open
FROM r WHERE finished > 0"""
WAIT_SPLIT_SQL = f"""
WITH t AS ({CURRENT_STATE_SQL}),
m AS (SELECT DISTINCT message_id, ticket_id, sent_at::TIMESTAMP AS sent_at, kind FROM ticket_messages
      WHERE kind IN ('agent_reply', 'customer_message')),
g AS (SELECT t.ticket_id, m.kind, coalesce(lag(m.kind) OVER w, 'customer_message') AS before,
             date_diff('microsecond', coalesce(lag(m.sent_at) OVER w, t.created_at), m.sent_at) / 3600000000.0 AS h
      FROM t JOIN m ON m.ticket_id = t.ticket_id AND m.sent_at >= t.created_at
      WINDOW w AS (PARTITION BY t.ticket_id ORDER BY m.sent_at, m.message_id))
SELECT ticket_id, coalesce(sum(h) FILTER (WHERE before = 'customer_message'), 0) AS agent_hours,
       coalesce(sum(h) FILTER (WHERE before = 'agent_reply'), 0) AS customer_hours,
       count(*) FILTER (WHERE before = 'customer_message' AND kind = 'agent_reply') AS answers
FROM g GROUP BY ticket_id"""
OPEN_DEADLINES_SQL = f"""
SELECT t.ticket_id, t.priority, t.sla_plan, t.assigned_agent,
       t.created_at + to_microseconds(CAST(p.limit_hours * 3600000000 AS BIGINT)) AS due_at,
       date_diff('microsecond', (SELECT max(event_time)::TIMESTAMP FROM uploads), t.created_at) / 3600000000.0
         + p.limit_hours AS hours_left
FROM ({CURRENT_STATE_SQL}) t JOIN sla_plans p ON p.plan_name = t.sla_plan
WHERE t.created_at IS NOT NULL AND p.limit_hours IS NOT NULL
  AND (t.status IS NULL OR t.status NOT IN ('Resolved', 'Closed'))"""
ISSUE_SURGES_SQL = f"""
WITH t AS (SELECT trim(replace(lower(issue_type), '_', ' '), ' ') AS issue_type, created_at::DATE AS created_date
           FROM ({CURRENT_STATE_SQL}) WHERE created_at IS NOT NULL),
d AS (SELECT issue_type, created_date, count(*) AS tickets FROM t WHERE issue_type != '' GROUP BY ALL),
e AS (SELECT d.*, (SELECT coalesce(sum(p.tickets), 0) / 28.0 FROM d p WHERE p.issue_type = d.issue_type
                   AND p.created_date BETWEEN d.created_date - 28 AND d.created_date - 1) AS expected FROM d)
SELECT issue_type, created_date, tickets, expected FROM e
WHERE tickets > expected + 3 * sqrt(expected + 1) AND created_date >= (SELECT min(created_date) + 28 FROM d)"""
