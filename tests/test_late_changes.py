"""Tables, exports and joins on rows made up for the tests: late columns, empty texts, missing keys."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from ticketflow.operators.windows import flag_recent_predecessor
from ticketflow.session import run_dir
from ticketflow.sources.catalog import refresh_table, register_table
from ticketflow.sources.files import export_result, read_result


def test_refresh_shows_new_partitions_and_columns(spark):
    out, name = run_dir(spark, "late"), f"late_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "Emea")], "id int, region string").write.partitionBy("region").parquet(out)
    register_table(spark, name, out, partitioned=True)
    more = spark.createDataFrame([(2, "x", "Apac")], "id int, note string, region string")
    more.write.mode("append").partitionBy("region").parquet(out)
    rows = {(r.id, r.region, r.note) for r in refresh_table(spark, name).collect()}
    assert rows == {(1, "Emea", None), (2, "Apac", "x")}


def test_result_export_keeps_empty_text_nulls_and_line_breaks(spark):
    df = spark.createDataFrame([("", 1), (None, 2), ("a\nb, \"c\"", 3)], "plan string, n int")
    out = run_dir(spark, "export")
    export_result(df, out)
    assert {tuple(r) for r in read_result(spark, out, df.schema).collect()} == {tuple(r) for r in df.collect()}


def test_rows_without_a_key_are_one_key(spark):
    rows = [(None, "2024-01-01 00:00:00", 1), (None, "2024-01-03 00:00:00", 2), ("c", "2024-01-03 00:00:00", 3)]
    df = spark.createDataFrame(rows, "k string, t string, i int").withColumn("t", F.to_timestamp("t"))
    got = {r.i: r.has_predecessor for r in flag_recent_predecessor(df, "k", "t", "i", 168).collect()}
    assert got == {1: False, 2: True, 3: False}
