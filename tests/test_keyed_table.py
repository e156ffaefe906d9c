"""Tables kept by key: small merges touch few buckets, and a crashed merge changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ticketflow.operators.keyed_table import KeyedTable, Summary, insert_first
from ticketflow.operators.state import merge_latest
from ticketflow.session import run_dir


def _replace(stored, new):
    kept = new if stored is None else stored.join(new.select("id"), "id", "left_anti").unionByName(new)
    return kept


def test_small_merge_rewrites_few_buckets(spark):
    groups = Summary([(F.col("v") % 3).alias("g")], [F.count(F.lit(1)).alias("n")])
    table = KeyedTable(spark, run_dir(spark, "keyed"), "id", buckets=16, summary=groups)
    assert table.read() is None
    table.merge(spark.range(1000).withColumn("v", F.col("id")), _replace)
    before = {f for r in table.read().select(F.input_file_name()).distinct().collect() for f in r}
    for _ in range(2):
        table.merge(spark.range(7, 9).withColumn("v", F.lit(-3).cast("long")), _replace)
    table.merge(spark.range(0).withColumn("v", F.col("id")), _replace)
    after = {f for r in table.read().select(F.input_file_name()).distinct().collect() for f in r}
    assert len(before) == 16 and len(before - after) <= 2
    want = {i: -3 if i in (7, 8) else i for i in range(1000)}
    assert {r.id: r.v for r in table.read().collect()} == want
    totals = table.read_summary().groupBy("g").agg(F.sum("n").alias("n")).collect()
    assert {r.g: r.n for r in totals if r.n} == {g: sum(v % 3 == g for v in want.values()) for g in range(3)}


def test_first_row_stays_whatever_comes_later(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed"), "ticket_id", buckets=4)
    uploads = spark.createDataFrame([(2, dt.datetime(2025, 1, 2)), (3, dt.datetime(2025, 1, 1))], "upload_id long, event_time timestamp")
    shape = "ticket_id string, upload_id long, note string"
    batches = [[("a", 2, "x"), ("a", 3, "y"), (None, 3, "z")], [("a", 9, "later"), ("b", 9, "no notification"), ("b", 2, "x")]]
    for batch in [*batches, *batches]:
        insert_first(table, spark.createDataFrame(batch, shape), uploads)
    assert {(r.ticket_id, r.note) for r in table.read().collect()} == {("a", "y"), ("b", "no notification")}


def test_known_tickets_are_matched_without_a_broadcast(spark, monkeypatch):
    merges = []
    monkeypatch.setattr(KeyedTable, "merge", lambda self, rows, combine: merges.append(combine))
    uploads = spark.createDataFrame([], "upload_id long, event_time timestamp")
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "ticket_id string, upload_id long")
    insert_first(KeyedTable(spark, "unused", "ticket_id"), rows, uploads)
    new = rows.withColumn("event_time", F.lit(None).cast("timestamp"))
    both = merges[0](new.where("ticket_id = 'a'"), new)
    assert "Broadcast" not in both._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.ticket_id for r in both.collect()) == ["a", "b"]


def test_newer_rows_replace_stored_ones_in_one_shuffle(spark):
    stored = spark.createDataFrame([("a", 1, "old"), ("b", 5, "kept"), ("c", 1, "alone")], "id string, at int, note string")
    new = spark.createDataFrame([("a", 2, "newer"), ("a", 3, "newest"), ("b", 4, "late"), ("d", 1, "first")], stored.schema)
    merged = merge_latest(stored, new, "id", F.col("at"), stored.columns)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert {r.id: r.note for r in merged.collect()} == {"a": "newest", "b": "kept", "c": "alone", "d": "first"}
