"""Files laid out by time: reads of a time range skip the others, and compaction keeps every row."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ticketflow.operators.publish import publish
from ticketflow.plans.etl import compact_by_time, processed_rows
from ticketflow.session import run_dir
from ticketflow.sources.files import read_processed, write_in_order


def test_three_months_skip_most_row_groups(spark, sf001):
    out = run_dir(spark, "by-time")
    rows = processed_rows(spark, sf001)
    write_in_order(rows, out, "created_at", 40)
    start, end = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    groups = read = 0
    for path in glob.glob(f"{out.removeprefix('file:')}/*.parquet"):
        about = pq.ParquetFile(path).metadata
        column = about.schema.names.index("created_at")
        for i in range(about.num_row_groups):
            found = about.row_group(i).column(column).statistics
            groups += 1
            read += found.has_min_max and found.max >= start and found.min < end
    assert groups >= 30 and 0 < read <= groups / 5
    wanted = rows.where("created_at >= '2025-01-01' AND created_at < '2025-04-01'").count()
    assert read_processed(spark, out, "2025-01-01", "2025-04-01").count() == wanted > 0


def test_one_time_fills_several_files(spark):
    out = run_dir(spark, "by-time")
    rows = spark.range(4000).withColumn("t", F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id")))
    write_in_order(rows, out, "t", 10)
    sizes = [r["count"] for r in spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) <= 10 and max(sizes) < 1000


def test_compaction_keeps_all_rows(spark, odd):
    root, name = run_dir(spark, "compaction"), "compaction_test"
    rows = processed_rows(spark, odd)
    publish(rows.repartition(90), name, root)
    before = spark.table(name).groupBy(F.xxhash64(*rows.columns).alias("h")).count().collect()
    report = compact_by_time(spark, name, root).collect()
    after = spark.table(name)
    assert after.columns == rows.columns
    assert sorted(before) == sorted(after.groupBy(F.xxhash64(*rows.columns).alias("h")).count().collect())
    total = after.count()
    assert sum(r.rows for r in report) == after.where("created_at IS NOT NULL").count()
    assert all(r.rows <= r.rows_read <= r.rows + max(1000, total / 10) for r in report)
