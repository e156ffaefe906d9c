"""Publishing switches readers to a new version only after a complete, checked write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketflow.operators.publish import PublishError, publish
from ticketflow.session import run_dir
from ticketflow.sources.catalog import register_table


def test_failed_publish_keeps_previous_version(spark):
    root = run_dir(spark, "publish-test")
    name = "publish_test_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.range(10).withColumn("v", F.col("id") * 2)
    publish(first, name, root, expected_rows=10)
    assert spark.table(name).count() == 10

    # The row-count gate refuses a version with the wrong number of rows.
    with pytest.raises(PublishError):
        publish(spark.range(7).withColumn("v", F.lit(0)), name, root, expected_rows=8)
    assert sorted(r.id for r in spark.table(name).collect()) == list(range(10))

    # A write that fails part-way (a division by zero under ANSI mode) changes nothing either.
    failing = spark.range(5).withColumn("v", F.expr("1 div (id - id)"))
    with pytest.raises(PublishError):
        publish(failing, name, root)
    assert spark.table(name).count() == 10

    publish(spark.range(3).withColumn("v", F.lit(5)), name, root, expected_rows=3)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]


def test_readers_see_the_columns_of_the_new_version(spark):
    root, name = run_dir(spark, "publish-columns"), "publish_columns_table"
    spark.range(4).select("id", F.lit("x").alias("note")).write.parquet(f"{root}/first")
    register_table(spark, name, f"{root}/first")
    publish(spark.range(3).select(F.col("id").cast("string"), F.lit(1.5).alias("hours")), name, root)
    assert spark.table(name).dtypes == [("id", "string"), ("hours", "double")]
    assert spark.sql(f"SELECT sum(hours) FROM {name}").first()[0] == 4.5
    assert spark.read.parquet(f"{root}/first").count() == 4


def test_publish_leaves_the_session_fit_for_models(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    publish(spark.range(5), "publish_model_table", run_dir(spark, "publish-model"))
    rows = VectorAssembler(inputCols=["id"], outputCol="features").transform(spark.range(40))
    rows = rows.withColumn("label", (F.col("id") > 20).cast("double"))
    assert len(LogisticRegression(maxIter=5).fit(rows).transform(rows).collect()) == 40


def test_upsert_is_idempotent_and_resumes(spark, sf0001):
    from ticketflow.operators.keyed_table import current_state, upsert_files
    from ticketflow.session import table

    tickets, uploads = table(spark, sf0001, "tickets"), table(spark, sf0001, "uploads")
    state_dir = run_dir(spark, "upsert-test")
    ids = sorted(r[0] for r in tickets.select("upload_id").distinct().collect())
    upsert_files(spark, state_dir, tickets.where(F.col("upload_id").isin(ids[: len(ids) // 2])), uploads)
    upsert_files(spark, state_dir, tickets, uploads)
    once = current_state(spark, state_dir).collect()
    upsert_files(spark, state_dir, tickets, uploads)
    again = current_state(spark, state_dir).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, again))
    fresh_dir = run_dir(spark, "upsert-test")
    upsert_files(spark, fresh_dir, tickets, uploads)
    all_at_once = current_state(spark, fresh_dir).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, all_at_once))
