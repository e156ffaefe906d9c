"""Physical plans: filters reach the Parquet scan, top-k limits before the shuffle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from ticketflow.llm import simhash_dedup
from ticketflow.operators.joins import split_join
from ticketflow.operators.similarity import near_duplicate_pairs
from ticketflow.plans import etl, reports, state


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_filter_is_pushed_to_parquet(spark):
    plan = _plan(etl.scan_time_range(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_region_filter_prunes_partitions(spark):
    plan = _plan(etl.scan_region(spark, os.path.join(data_root(), "sf0.001")))
    assert "PartitionFilters: [" in plan and "region" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_top_k_limits_before_shuffle(spark):
    plan = _plan(state.slowest_tickets_per_priority(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_aggregates_partially_and_reads_few_columns(spark):
    plan = _plan(reports.report_sla_by_plan(spark, os.path.join(data_root(), "sf0.001")))
    assert "partial_count" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "initial_message" not in read and "customer_id" not in read


def test_latest_state_reads_only_the_columns_of_the_report(spark):
    plan = _plan(state.customer_top_k(spark, os.path.join(data_root(), "sf0.001")))
    read = [x.split("\n")[0] for x in plan.split("ReadSchema: ")[1:]]
    assert "struct<ticket_id:string,customer_id:string,upload_id:bigint>" in read


def _entries(spark, ids: str):
    """Few rows, each of which is exploded into many; made up for the test."""
    return spark.range(50).select(F.col("id").alias(ids))


def test_fingerprint_pairs_are_not_broadcast(spark):
    plan = _plan(simhash_dedup.linked_fingerprints(_entries(spark, "fingerprint")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_are_matched_without_a_broadcast(spark):
    rows = _entries(spark, "k")
    plan = _plan(split_join(rows, rows.groupBy("k").count(), ["k"]))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_pairs_are_not_broadcast(spark):
    terms = F.split(F.lit("my printer is on fire"), " ").alias("terms")
    docs = _entries(spark, "id").select(F.col("id").cast("string").alias("id"), F.lit("c").alias("k"), F.timestamp_seconds("id").alias("t"), terms)
    plan = _plan(near_duplicate_pairs(docs, "id", "k", "t", "terms"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_are_dealt_out_before_copies_are_counted(spark):
    rows = spark.createDataFrame([("a", float("nan")), ("a", float("nan")), (None, None), (None, None), ("a", 1.0)], "t string, x double")
    copies = reports.exact_copies(rows)
    assert "REBALANCE_PARTITIONS" in _plan(copies)
    assert sorted(r.n_copies for r in copies.collect()) == [1, 2, 2]
