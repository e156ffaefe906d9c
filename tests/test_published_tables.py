"""The tables that landing jobs leave behind."""

from __future__ import annotations

import os
from ticketflow.plans import etl
from ticketflow.schema import PROCESSED_COLUMNS
from ticketflow.session import table
from ticketflow.sources.catalog import query


def test_catalog_reports_what_readers_see(spark, sf0001):
    got = etl.catalog_processed(spark, sf0001).collect()
    types = {r.column_name: r.data_type for r in got}
    assert [r.column_name for r in sorted(got)] == list(PROCESSED_COLUMNS)
    assert {r.rows for r in got} == {table(spark, sf0001, "tickets").count()}
    others = {"created_at": "timestamp", "resolution_time_hours": "double", "upload_id": "bigint"}
    whole = ("reopened", "csat_score", "is_resolved", "sla_breached", "sentiment_score")
    assert types == {c: others.get(c, "int" if c in whole else "string") for c in PROCESSED_COLUMNS}
