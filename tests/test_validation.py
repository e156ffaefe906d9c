"""Validation routes each raw row to the processed table or to quarantine with its reasons."""

from __future__ import annotations

from ticketflow.plans.etl import quarantine_split, validation_reasons
from ticketflow.schema import PROCESSED_COLUMNS, TICKETS_SCHEMA
from ticketflow.session import run_dir


def _rows(spark):
    # Made-up raw rows: one valid, and one for each broken rule (one breaking several).
    base = {c: None for c in TICKETS_SCHEMA.fieldNames()}
    specs = [
        dict(ticket_id="T1", created_at="2024-03-01T10:00:00", csat_score=4, resolution_time_hours=3.0),
        dict(ticket_id="  ", created_at="2024-03-01T10:00:00"),
        dict(ticket_id="T3", created_at="2024-02-30T10:00:00", csat_score=6),
        dict(ticket_id="T4", created_at="2024-03-01T10:00:00", resolution_time_hours=float("nan")),
        dict(ticket_id=None, created_at=None, csat_score=0, resolution_time_hours=-1.0),
    ]
    rows = []
    for i, spec in enumerate(specs):
        row = {**base, **spec, "upload_id": i}
        rows.append(tuple(row[c] for c in TICKETS_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, TICKETS_SCHEMA)


def test_reasons_and_routing(spark):
    df = _rows(spark)
    reasons = {r.upload_id: list(r.reasons) for r in validation_reasons(df).collect()}
    assert reasons == {
        0: [],
        1: ["missing_id"],
        2: ["bad_created_at", "csat_out_of_range"],
        3: ["bad_hours"],
        4: ["missing_id", "bad_created_at", "csat_out_of_range", "bad_hours"],
    }
    base = run_dir(spark, "validation-test")
    quarantine_split(df, f"{base}/processed", f"{base}/quarantine")
    processed = spark.read.parquet(f"{base}/processed")
    assert tuple(processed.columns) == PROCESSED_COLUMNS
    assert [r.upload_id for r in processed.collect()] == [0]
    quarantined = {r.upload_id: list(r.reasons) for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert quarantined == {k: v for k, v in reasons.items() if v}
