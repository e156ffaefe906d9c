"""Service reports against reference SQL, and on small rows made up for the tests."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_views
from ticketflow.plans import service

CASES = [
    (service.ticket_first_response_time, service.FIRST_RESPONSE_SQL),
    (service.awaiting_reply_queue, service.AWAITING_REPLY_SQL),
    (service.sla_overrun_report, service.SLA_OVERRUN_SQL),
    (service.time_to_resolution_curve, service.TIME_TO_RESOLUTION_SQL),
    (service.ticket_wait_split, service.WAIT_SPLIT_SQL),
    (service.open_sla_deadlines, service.OPEN_DEADLINES_SQL),
    (service.issue_surges, service.ISSUE_SURGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_views(sf001), sql)


@pytest.mark.parametrize("job", [job for job, _ in CASES], ids=[job.__name__ for job, _ in CASES])
def test_job_runs_on_odd_tables(spark, odd, job):
    rows = job(spark, odd).collect()
    assert rows and len({r[:2] for r in rows}) == len(rows)


def test_medians_of_null_groups(spark):
    made = [(None, 5), (None, 1), (None, 2), ("a", 4_000_000_000), ("a", 1)]
    frame = spark.createDataFrame(made, "g string, v long").selectExpr("struct(g) AS line", "v")
    got = {r.line.g: r.median for r in service.exact_medians(frame, "line", "v").collect()}
    assert got == {None: 2.0, "a": 2_000_000_000.5}


def test_curve_counts_unfinished_tickets(spark):
    made = [("High", 1.0, True), ("High", 2.0, False), ("High", 3.0, True), (None, 1.5, True), (None, 1.5, True)]
    frame = spark.createDataFrame(made, "priority string, hours double, finished boolean")
    got = {(r.priority, r.hours): (r.at_risk, r.finished, round(r.share_open, 9)) for r in service.survival_curve(frame).collect()}
    assert got == {("High", 1.0): (3, 1, round(2 / 3, 9)), ("High", 3.0): (1, 1, 0.0), (None, 1.5): (2, 2, 0.0)}


def test_waiting_alternates_with_messages(spark):
    """Messages made up for the test, over several days and with a repeated row."""
    tickets = spark.sql("SELECT 'a' AS ticket_id, TIMESTAMP'2025-01-01 22:00:00' AS created_at UNION ALL SELECT 'b', NULL")
    made = [
        (1, "a", "2025-01-01 20:00:00", "agent_reply"),
        (2, "a", "2025-01-01 23:00:00", "agent_reply"),
        (3, "a", "2025-01-01 23:30:00", "agent_reply"),
        (4, "a", "2025-01-03 23:30:00", "customer_message"),
        (4, "a", "2025-01-03 23:30:00", "customer_message"),
        (5, "a", "2025-01-03 23:45:00", "internal_note"),
        (6, "a", "2025-01-04 01:00:00", "agent_reply"),
        (7, "b", "2025-01-04 01:00:00", "agent_reply"),
        (8, None, "2025-01-04 01:00:00", "agent_reply"),
    ]
    messages = spark.createDataFrame(made, "message_id long, ticket_id string, sent_at string, kind string")
    messages = messages.selectExpr("message_id", "ticket_id", "CAST(sent_at AS timestamp) AS sent_at", "kind")
    assert [tuple(r) for r in service.waiting_times(tickets, messages).collect()] == [("a", 2.5, 48.5, 2)]


def test_surge_needs_history_and_counts_quiet_days(spark):
    made = [("vpn", 0, 50), ("vpn", 27, 50), ("vpn", 28, 10), ("vpn", 29, 14), ("mail", 40, 3), ("mail", 41, 4)]
    daily = spark.createDataFrame(made, "issue_type string, day int, tickets long").selectExpr(
        "issue_type", "date_add(DATE'2025-01-01', day) AS created_date", "tickets"
    )
    got = {(r.issue_type, r.created_date.isoformat(), r.expected) for r in service.surges(daily).collect()}
    assert got == {("vpn", "2025-01-29", 100 / 28), ("vpn", "2025-01-30", 60 / 28), ("mail", "2025-02-11", 3 / 28)}
