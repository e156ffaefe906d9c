"""File ingestion scenarios on small made-up export files written by the test."""

from __future__ import annotations

import os
import tempfile

from ticketflow.schema import EXPORT_COLUMNS, PROCESSED_COLUMNS
from ticketflow.streaming.ingest import export_schema, ingest_landing_text, ingest_stream, read_written

HEADER = ",".join(EXPORT_COLUMNS)


def _row(tid: str, status: str = "resolved", hours: str = "10") -> str:
    # A made-up ticket; the message holds a quoted comma, a doubled quote and a line break.
    vals = {c: "" for c in EXPORT_COLUMNS}
    vals.update(
        ticket_id=tid,
        created_at="2024-03-01T10:00:00",
        status=status,
        sla_plan="gold",
        resolution_time_hours=hours,
        initial_message='"it says ""no"",\nthen stops"',
        customer_sentiment="positive",
    )
    return ",".join(vals[c] for c in EXPORT_COLUMNS)


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_each_landing_file_is_ingested_once(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = tempfile.mkdtemp(prefix="ingest-")
    raw, out, ckpt = f"{base}/raw", f"{base}/processed-stream", f"{base}/checkpoint"
    schema = export_schema(with_file_id=None)

    def run():
        ingest_stream(spark, raw, out, ckpt, schema=schema).awaitTermination()
        return sorted(r.ticket_id for r in spark.read.parquet(out).collect())

    _write(f"{raw}/a.csv", [HEADER, _row("A1"), _row("A2", "open", "")])
    _write(f"{base}/processed/other.csv", [HEADER, _row("P1")])
    assert run() == ["A1", "A2"]
    _write(f"{raw}/b.csv", [HEADER, _row("B1")])
    _write(f"{raw}/empty.csv", [HEADER])
    assert run() == ["A1", "A2", "B1"]
    assert run() == ["A1", "A2", "B1"]
    # A file rewritten under a name already seen is not read again by the stream.
    _write(f"{raw}/a.csv", [HEADER, _row("A9")])
    assert run() == ["A1", "A2", "B1"]

    rows = {r.ticket_id: r for r in spark.read.parquet(out).collect()}
    assert tuple(spark.read.parquet(out).columns) == PROCESSED_COLUMNS
    assert {r.upload_id.rsplit("/", 1)[-1] for r in rows.values()} == {"a.csv", "b.csv"}
    assert rows["A1"].status == "Resolved" and rows["A1"].is_resolved == 1
    assert rows["A2"].resolution_time_hours == 0.0 and rows["A2"].resolution_speed == "Unresolved"
    assert rows["B1"].sla_plan == "Gold"


def test_many_tasks_read_one_landing_file(spark):
    base = tempfile.mkdtemp(prefix="ingest-text-")
    _write(f"{base}/raw/7.csv", [HEADER, *(_row(f"T{i}") for i in range(300))])
    _write(f"{base}/raw/8.csv", [HEADER])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        for _ in range(2):
            ingest_landing_text(spark, f"{base}/raw", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = read_written(spark, f"{base}/out").collect()
    assert sorted((r.upload_id, r.record_no, r.ticket_id) for r in rows) == [(7, i + 1, f"T{i}") for i in range(300)]
    assert {r.initial_message for r in rows} == {'it says "no",\nthen stops'}
