"""Erasure of customers and the rollback of faulty exports, against independent computations."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest

from tests.conftest import assert_same_rows, duck_views, rows_of_spark
from ticketflow.plans import corrections
from ticketflow.plans.reference_sql import CURRENT_STATE_SQL
from ticketflow.session import table


def _records(lines):
    """(first line, last line, fields by name) of a file's records, by Python's reader."""
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
    names = [n.lstrip("\ufeff").strip() for n in next(reader)]
    last = reader.line_num
    for fields in reader:
        first, last = last, reader.line_num
        if fields:
            yield first, last, dict(zip(names, fields))


def _expected(folder):
    """The log and the remaining landing lines and message ids, computed row by row."""
    con = duck_views(folder)
    log, gone = defaultdict(Counter), set()
    for upload, customer, ticket in con.execute("SELECT upload_id, customer_id, ticket_id FROM tickets").fetchall():
        erased = (customer or "").endswith("7")
        log["tickets", upload][erased] += 1
        if erased:
            gone.add(ticket)
    files = defaultdict(list)
    for upload, number, line in con.execute("SELECT upload_id, line_no, line FROM landing_lines ORDER BY ALL").fetchall():
        files[upload].append((number, line))
    left = set()
    for upload, rows in files.items():
        dead = set()
        for first, last, fields in _records([line for _, line in rows]):
            if fields.get("customer_id", "").endswith("7"):
                dead.update(range(first, last))
                gone.add(fields.get("ticket_id") or None)
        log["landing_lines", upload] += Counter({True: len(dead), False: len(rows) - len(dead)})
        left |= {(upload, number, line) for i, (number, line) in enumerate(rows) if i not in dead}
    kept = []
    for message, ticket in con.execute("SELECT message_id, ticket_id FROM ticket_messages").fetchall():
        erased = ticket is not None and ticket in gone
        log["ticket_messages", None][erased] += 1
        kept += [] if erased else [message]
    return {(*key, n[True], n[False]) for key, n in log.items() if n[True]}, left, sorted(kept)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_erased_customers_leave_every_table(spark, request, tmp_path, scale):
    folder, out = request.getfixturevalue(scale), str(tmp_path / "erased")
    log, lines, messages = _expected(folder)
    assert {tuple(r) for r in corrections.erase_customers(spark, folder, out=out).collect()} == log
    assert {tuple(r) for r in table(spark, out, "landing_lines").select("upload_id", "line_no", "line").collect()} == lines
    assert sorted(r[0] for r in table(spark, out, "ticket_messages").select("message_id").collect()) == messages
    published = spark.table(corrections.PROCESSED_TABLE)
    assert published.where("customer_id LIKE '%7'").isEmpty()
    assert published.count() == table(spark, folder, "tickets").where("coalesce(customer_id, '') NOT LIKE '%7'").count()
    assert corrections.erase_customers(spark, out, out=str(tmp_path / "again")).isEmpty()


def test_rollback_equals_a_table_without_the_faulty_exports(spark, sf001):
    con = duck_views(sf001)
    log = corrections.bad_export_rollback(spark, sf001)
    assert_same_rows(log, con, corrections.ROLLBACK_SQL)
    assert {r.action for r in log.select("action").distinct().collect()} == {"removed", "restored", "kept"}
    con.execute("CREATE TABLE good AS SELECT * FROM tickets ANTI JOIN (SELECT upload_id FROM uploads WHERE "
                "event_time::TIMESTAMP >= '2025-06-01' AND event_time::TIMESTAMP < '2025-07-01') USING (upload_id)")
    con.execute("DROP VIEW tickets; ALTER TABLE good RENAME TO tickets")
    states = spark.table(corrections.STATES_TABLE)
    assert_same_rows(states, con, CURRENT_STATE_SQL)


def test_second_rollback_changes_nothing(spark, odd, tmp_path):
    first = corrections.bad_export_rollback(spark, odd)
    before = rows_of_spark(spark.table(corrections.STATES_TABLE))
    tickets, uploads = table(spark, odd, "tickets"), table(spark, odd, "uploads")
    faulty = uploads.where("event_time >= '2025-06-01' AND event_time < '2025-07-01'")
    again = corrections.roll_back_exports(spark, corrections.STATES_TABLE, tickets, uploads, faulty, str(tmp_path / "again"))
    assert rows_of_spark(spark.table(corrections.STATES_TABLE)) == before
    assert rows_of_spark(again.select("ticket_id", "upload_id")) == rows_of_spark(first.select("ticket_id", "upload_id"))


def test_tickets_are_not_shuffled_to_erase_customers(spark, sf0001, monkeypatch):
    plans, stored = {}, corrections._stored

    def seen(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, path)

    monkeypatch.setattr(corrections, "_stored", seen)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        corrections.erase_customers(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans["tickets.parquet"] and "SortMergeJoin" not in plans["tickets.parquet"]
    assert "SortMergeJoin" in plans["ticket_messages.parquet"]
