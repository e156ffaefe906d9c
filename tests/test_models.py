"""Held-out quality of the models: each must beat its trivial baseline by the stated margin."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.conftest import data_root
from ticketflow.plans import models
from ticketflow.plans.state import state_of
from ticketflow.schema import TICKETS_SCHEMA, UPLOADS_SCHEMA


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_sentiment_classifier_beats_majority(spark, folder):
    out = models.sentiment_classifier(spark, folder).toPandas()
    assert len(out) > 0
    labels = {"Very_Negative", "Negative", "Neutral", "Positive", "Very_Positive"}
    assert set(out["predicted"]) <= labels
    state = state_of(spark, folder, ["ticket_id", "customer_sentiment"]).toPandas()
    train = state[~state["ticket_id"].str.contains(r"[01]$", na=False)]
    canon = {l.lower(): l for l in labels}
    majority = train["customer_sentiment"].str.strip().str.lower().map(canon).dropna().mode()[0]
    accuracy = (out["actual"] == out["predicted"]).mean()
    baseline = (out["actual"] == majority).mean()
    assert accuracy >= baseline + 0.10, (accuracy, baseline)


def test_csat_predictor_beats_median(spark, folder):
    out = models.csat_predictor(spark, folder).toPandas()
    s = state_of(spark, folder).toPandas()
    train = s[
        ~s["ticket_id"].str.contains(r"[01]$", na=False)
        & s["csat_score"].between(1, 5)
        & s["status"].isin(["Resolved", "Closed"])
    ]
    median = train["csat_score"].median()
    mae = (out["actual"] - out["predicted"]).abs().mean()
    base = (out["actual"] - median).abs().mean()
    assert mae < base, (mae, base)


def test_resolution_time_model_beats_mean(spark, folder):
    out = models.resolution_time_model(spark, folder).toPandas()
    s = state_of(spark, folder).toPandas()
    h = s["resolution_time_hours"]
    train = s[~s["ticket_id"].str.contains(r"[01]$", na=False) & (h > 0) & h.notna()]
    mean = train["resolution_time_hours"].map(math.log).mean()
    rmse = ((out["actual_log_hours"] - out["predicted_log_hours"]) ** 2).mean() ** 0.5
    base = ((out["actual_log_hours"] - mean) ** 2).mean() ** 0.5
    assert rmse <= 0.97 * base, (rmse, base)


def test_breach_risk_auc(spark, folder):
    out = models.breach_risk_model(spark, folder).toPandas()
    assert out["risk"].between(0, 1).all()
    pos = out[out["actual"] == 1]["risk"].to_numpy()
    neg = out[out["actual"] == 0]["risk"].to_numpy()
    import numpy as np

    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.70, auc


def test_training_data_comes_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    tickets = spark.range(1000).selectExpr("concat('T', id) AS ticket_id", "1L AS upload_id")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TICKETS_SCHEMA if f.name not in tickets.columns}
    tickets.withColumns(absent).select(*TICKETS_SCHEMA.names).write.parquet(str(tmp_path / "tickets.parquet"))
    spark.createDataFrame([], UPLOADS_SCHEMA).write.parquet(str(tmp_path / "uploads.parquet"))
    monkeypatch.setattr(models, "_PART_ROWS", 20)
    frame = models._creation_frame(spark, str(tmp_path))
    sizes = frame.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) <= 40


def test_likeliest_class_is_that_of_the_model(spark):
    # Most coefficients are zero, and one row has no feature at all.
    rows = [(float(i % 3), Vectors.sparse(1000, {i % 3: 1.0 + i % 2, 10 + i % 7: 0.5})) for i in range(60)]
    df = spark.createDataFrame([*rows, (1.0, Vectors.sparse(1000, {}))], ["label", "features"])
    model = LogisticRegression(family="multinomial", regParam=0.01).fit(df)
    both = model.transform(df).select("prediction", models._likeliest_class(model, "features").alias("own")).collect()
    assert len({r.own for r in both}) == 3 and all(r.prediction == r.own for r in both)


def test_messages_are_split_into_terms_once(spark, folder, monkeypatch):
    made = []
    split = models.RegexTokenizer.transform
    monkeypatch.setattr(models.RegexTokenizer, "transform", lambda self, df: made.append(1) or split(self, df))
    plan = models.sentiment_classifier(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert made == [1] and "initial_message" not in plan and "msg" not in plan
