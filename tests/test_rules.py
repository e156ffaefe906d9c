"""Every rule boundary, on raw rows built here, under both presets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ticketflow import DOCUMENTED, LITERAL, process_tickets
from ticketflow.schema import PROCESSED_COLUMNS, TICKETS_SCHEMA

NAN = float("nan")

# status, sla_plan, hours, sentiment, csat -> is_resolved, sla_breached, speed,
# sentiment (literal, documented), csat bucket (literal, documented)
CASES = [
    ("resolved", "standard", 48.0, "neutral", 3, 1, 0, "Slow", (0, 0), ("Neutral", "Neutral")),
    ("RESOLVED", "standard", 48.01, "negative", 2, 1, 1, "Slow", (-1, -1), ("Detractor", "Detractor")),
    ("resolved", "GOLD", 24.0, "positive", 4, 1, 0, "Normal", (1, 1), ("Promoter", "Promoter")),
    ("resolved", "gold", 24.01, "very_positive", 5, 1, 1, "Slow", (0, 2), ("Promoter", "Promoter")),
    ("resolved", "platinum", 8.0, "Very_Negative", 1, 1, 0, "Normal", (0, -2), ("Detractor", "Detractor")),
    ("resolved", "platinum", 8.01, "very negative", None, 1, 1, "Normal", (0, 0), ("Promoter", None)),
    ("open", "platinum", None, None, 0, 0, 0, "Unresolved", (0, 0), ("Detractor", None)),
    ("resolved", "gold", 0.0, "mixed", 6, 1, 0, "Unresolved", (0, 0), ("Promoter", None)),
    ("closed", "gold", 4.0, "neutral", 3, 0, 0, "Fast", (0, 0), ("Neutral", "Neutral")),
    ("in_progress", "gold", 4.01, "neutral", 3, 0, 0, "Normal", (0, 0), ("Neutral", "Neutral")),
    ("resolved", "basic", 72.0, "neutral", 3, 1, 0, "Slow", (0, 0), ("Neutral", "Neutral")),
    (None, None, 72.01, "neutral", 3, 0, 0, "Very Slow", (0, 0), ("Neutral", "Neutral")),
    (" resolved", "standard", -1.0, "neutral", 3, 0, 0, "Fast", (0, 0), ("Neutral", "Neutral")),
    ("resolved", "standard", NAN, "neutral", 3, 1, 1, "Very Slow", (0, 0), ("Neutral", "Neutral")),
    ("resolved", " gold", 30.0, " neutral", 3, 1, 0, "Slow", (0, 0), ("Neutral", "Neutral")),
]


def _raw_rows(spark):
    rows = []
    for i, (status, plan, hours, senti, csat, *_rest) in enumerate(CASES):
        row = {c: None for c in TICKETS_SCHEMA.fieldNames()}
        row.update(
            ticket_id=f"T{i:03d}",
            created_at="2024-03-01T10:00:00",
            status=status,
            sla_plan=plan,
            resolution_time_hours=hours,
            customer_sentiment=senti,
            csat_score=csat,
            upload_id=i,
        )
        rows.append(tuple(row[c] for c in TICKETS_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, TICKETS_SCHEMA)


@pytest.mark.parametrize("preset,idx", [(LITERAL, 0), (DOCUMENTED, 1)], ids=["literal", "documented"])
def test_rule_boundaries(spark, preset, idx):
    out = process_tickets(_raw_rows(spark), preset).orderBy("ticket_id").collect()
    assert len(out) == len(CASES)
    for row, case in zip(out, CASES):
        _, _, _, _, _, resolved, breached, speed, senti, bucket = case
        assert row.is_resolved == resolved, (row.ticket_id, "is_resolved")
        assert row.sla_breached == breached, (row.ticket_id, "sla_breached")
        assert row.resolution_speed == speed, (row.ticket_id, "speed")
        assert row.sentiment_score == senti[idx], (row.ticket_id, "sentiment")
        assert row.csat_bucket == bucket[idx], (row.ticket_id, "csat")


def test_processed_columns_and_fills(spark):
    out = process_tickets(_raw_rows(spark))
    assert tuple(out.columns) == PROCESSED_COLUMNS
    rows = out.collect()
    assert all(r.region == "Unknown" for r in rows)
    assert all(r.resolution_summary == "Pending" for r in rows)
    hours = [r.resolution_time_hours for r in rows]
    assert hours[6] == 0.0 and math.isnan(hours[13])


def test_title_case_edges(spark):
    # Made-up category spellings, including blanks and non-ASCII letters.
    values = ["very_negative", "Very_Negative", "very negative", "a-b c", "NA", "APAC", "iOS", " gold", "", None, "éCOLE"]
    df = spark.createDataFrame([(v,) for v in values], "priority string")
    from ticketflow.operators.clean import title_case_columns

    got = [r.priority for r in title_case_columns(df, ["priority"]).collect()]
    assert got == ["Very_negative", "Very_negative", "Very Negative", "A-b C", "Na", "Apac", "Ios", " Gold", "", None, "École"]


def test_exact_timestamp_parsing(spark):
    texts = [
        "2024-03-01T10:00:00",
        "2024-02-30T10:00:00",
        "2024-03-01",
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00.250",
        "2024-03-01T10:00:00Z",
        "n/a",
        None,
    ]
    from ticketflow.functions import parse_exact_timestamp

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_exact_timestamp(F.col("s"), DOCUMENTED.timestamp_format)).collect()]
    assert got[0] is not None and got[0].strftime("%Y-%m-%d %H:%M:%S") == "2024-03-01 10:00:00"
    assert all(v is None for v in got[1:])


def test_presets_match_rule_tables(spark, sf0001):
    from ticketflow.session import table

    plans = {r.plan_name: r.limit_hours for r in table(spark, sf0001, "sla_plans").collect()}
    assert {k: v for k, v in plans.items() if v is not None} == dict(DOCUMENTED.sla_limits)
    scale = {r.label: r.score for r in table(spark, sf0001, "sentiment_scale").collect()}
    assert scale == dict(DOCUMENTED.sentiment_scores)


def test_pipeline_plan_has_no_shuffle_or_python(spark, sf0001):
    from ticketflow.plans.etl import processed_rows

    plan = processed_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "initial_message" not in plan.split("ReadSchema")[-1].split("\n")[0]
