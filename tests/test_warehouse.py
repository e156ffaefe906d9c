"""Ticket history, star schema and backfill of the raw zone."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_views, rows_of_spark
from ticketflow.plans import state, warehouse
from ticketflow.session import table


def test_history_matches_reference_sql(spark, sf001):
    assert_same_rows(warehouse.ticket_state_history(spark, sf001), duck_views(sf001), warehouse.TICKET_STATE_HISTORY_SQL)
    assert spark.table("ticket_history").where("version = 1").count() == state.current_ticket_state(spark, sf001).count()


def test_star_schema_joins_back_and_keeps_keys(spark, sf0001, odd):
    first = warehouse.support_star_schema(spark, sf0001)
    customers = {r.customer_id: r.customer_key for r in spark.table("dim_customer").collect()}
    current = state.current_ticket_state(spark, sf0001)
    joined = spark.sql(
        "SELECT ticket_id, customer_id, assigned_agent, product_area, issue_type, platform, f.created_date "
        "FROM fact_tickets f JOIN dim_customer USING (customer_key) JOIN dim_agent USING (agent_key) "
        "JOIN dim_issue USING (issue_key) LEFT JOIN dim_date d ON d.created_date = f.created_date "
        "WHERE f.created_date IS NULL OR d.created_date IS NOT NULL"
    )
    members = ["ticket_id", "customer_id", "assigned_agent", "product_area", "issue_type", "platform"]
    assert rows_of_spark(joined) == rows_of_spark(current.select(*members, F.to_date("created_at")))
    assert first.count() == current.count()
    warehouse.support_star_schema(spark, odd)
    later = Counter((r.customer_id, r.customer_key) for r in spark.table("dim_customer").collect())
    assert set(later.values()) == {1} and set(customers.items()) <= set(later)
    assert len({k for _, k in later}) == len(later) == len({c for c, _ in later})
    days = spark.table("dim_date").agg(F.count("*"), F.datediff(F.max("created_date"), F.min("created_date"))).first()
    assert days[0] == days[1] + 1
