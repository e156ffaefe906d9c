"""Models learned from the latest state of each ticket, with Spark MLlib.

Every model trains on tickets whose id does not end in 0 or 1 and reports predictions for the
held-out tickets that do, so its quality can be measured on tickets it never saw. Feature
preparation and training are distributed MLlib stages; only fitted model parameters (category
indexes, coefficients, trees) reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.text import TERM_PATTERN
from ticketflow.plans.state import state_of
from ticketflow.rules import DOCUMENTED
from ticketflow.session import table

# Attributes known when a ticket is created.
CREATION_FEATURES = (
    "priority",
    "channel",
    "customer_segment",
    "sla_plan",
    "region",
    "product_area",
    "issue_type",
    "platform",
)


#: Ticket rows per part of the training data.
_PART_ROWS = 250_000


def held_out() -> Column:
    """Hold-out rule: tickets whose id ends in 0 or 1."""
    return F.col("ticket_id").rlike("[01]$")


def _categorical_stages(columns) -> tuple[list, list[str]]:
    """Index and one-hot encode categorical columns, all columns fitted in one pass each."""
    cols = list(columns)
    indexed = [f"_{c}_ix" for c in cols]
    encoded = [f"_{c}_oh" for c in cols]
    stages = [
        StringIndexer(inputCols=cols, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]
    return stages, encoded


def _fit_predict(df: DataFrame, stages: list) -> DataFrame:
    train = df.where(~held_out())
    test = df.where(held_out())
    return Pipeline(stages=stages).fit(train).transform(test)


def sentiment_labels() -> Column:
    """Canonical sentiment label of a ticket, matched trimmed and ignoring case, else null."""
    key = F.lower(F.trim(F.col("customer_sentiment")))
    expr = None
    for label, _ in DOCUMENTED.sentiment_scores:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _likeliest_class(model: LogisticRegressionModel, features: str) -> Column:
    """The class that a multinomial `model` finds likeliest for the sparse vectors in the column `features`.

    It adds up the coefficients of a row's own features. The model's `transform` goes through all coefficients
    for every row when many of them are zero, which takes milliseconds with this many features.
    """
    weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()

    @F.pandas_udf("double")
    def likeliest(indices: pd.Series, values: pd.Series) -> pd.Series:
        rows = np.repeat(np.arange(len(indices)), indices.map(len))
        used = np.concatenate([*indices, []]).astype(int)
        amounts = np.concatenate([*values, []])
        margins = [np.bincount(rows, w[used] * amounts, len(indices)) + b for w, b in zip(weights, intercepts)]
        return pd.Series(np.argmax(margins, axis=0).astype(float))

    parts = F.unwrap_udt(features)
    return likeliest(parts["indices"], parts["values"])


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict the sentiment label from the first message: term TF-IDF + multinomial regression.

    Messages are split into terms once; fitting and predicting read the counts from the shared folder.
    """
    s = (
        state_of(spark, root, ["ticket_id", "customer_sentiment", "initial_message"])
        .select(
            "ticket_id",
            sentiment_labels().alias("actual"),
            F.coalesce("initial_message", F.lit("")).alias("msg"),
        )
        .where(F.col("actual").isNotNull())
    )
    terms = RegexTokenizer(inputCol="msg", outputCol="_terms", pattern=TERM_PATTERN, gaps=False).transform(s)
    counts = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << 18).transform(terms)
    counts = counts.select("ticket_id", "actual", "_tf").checkpoint()
    stages = [
        StringIndexer(inputCol="actual", outputCol="_label"),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", family="multinomial", maxIter=60, regParam=0.002
        ),
    ]
    labels, idf, regression = Pipeline(stages=stages).fit(counts.where(~held_out())).stages
    out = idf.transform(counts.where(held_out())).withColumn("prediction", _likeliest_class(regression, "_features"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labelsArray[0])
    return to_label.transform(out).select("ticket_id", "actual", "predicted")


def _creation_frame(spark: SparkSession, root: str) -> DataFrame:
    """Latest state with the columns the models use, checkpointed once to the shared folder.

    Fitting makes several passes over its input (indexing, then the solver); reading the
    checkpoint avoids recomputing the latest-state aggregation for each of them. Every pass reads
    whole parts, which grow on the way to training, so their number follows the rows of the table.
    """
    cols = [
        "ticket_id", *CREATION_FEATURES, "status", "csat_score", "resolution_time_hours", "sla_breached",
    ]
    parts = table(spark, root, "tickets").count() // _PART_ROWS + spark.sparkContext.defaultParallelism
    return state_of(spark, root, cols).repartition(parts).checkpoint()


def csat_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Predict the CSAT score of resolved or closed tickets; boosted trees fitted on absolute error."""
    s = _creation_frame(spark, root).where(
        F.col("csat_score").between(1, 5) & F.col("status").isin("Resolved", "Closed")
    )
    hours = F.nanvl(F.coalesce(F.col("resolution_time_hours"), F.lit(0.0)), F.lit(0.0))
    s = s.withColumn("_hours", hours).withColumn("_label", F.col("csat_score").cast("double"))
    cats, outputs = _categorical_stages(CREATION_FEATURES)
    stages = cats + [
        VectorAssembler(inputCols=outputs + ["_hours"], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="_label", lossType="absolute", maxIter=40, maxDepth=4),
    ]
    out = _fit_predict(s, stages)
    return out.select("ticket_id", F.col("csat_score").alias("actual"), F.col("prediction").alias("predicted"))


def resolution_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict log resolution hours from creation attributes with a linear model on one-hot codes."""
    h = F.col("resolution_time_hours")
    s = _creation_frame(spark, root).where((h > 0) & ~F.isnan(h)).withColumn("_label", F.log(h))
    cats, outputs = _categorical_stages(CREATION_FEATURES)
    stages = cats + [
        VectorAssembler(inputCols=outputs, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=50),
    ]
    out = _fit_predict(s, stages)
    return out.select(
        "ticket_id",
        F.col("_label").alias("actual_log_hours"),
        F.col("prediction").alias("predicted_log_hours"),
    )


def breach_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a ticket breaches its SLA, from creation attributes (logistic regression)."""
    s = _creation_frame(spark, root).withColumn("_label", F.col("sla_breached").cast("double"))
    cats, outputs = _categorical_stages(CREATION_FEATURES)
    stages = cats + [
        VectorAssembler(inputCols=outputs, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=50),
    ]
    out = _fit_predict(s, stages)
    return out.select(
        "ticket_id",
        F.col("sla_breached").cast("int").alias("actual"),
        vector_to_array("probability")[1].alias("risk"),
    )
