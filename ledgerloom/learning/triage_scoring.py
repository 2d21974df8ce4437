"""Predict which anomalies will be confirmed, using past analyst decisions, so that they can be reviewed first."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.triage import CONFIRMED, MUTED
from ledgerloom.tables import KPI_KEY

# Signals span many orders of magnitude, so they are log-transformed and capped where larger values add no information.
FEATURES = {
    "severity": "log1p(if(severity_score > 1000, 1000, severity_score))",
    "month_change": "log1p(if(abs(mom_pct) > 1000, 1000, abs(mom_pct)))",
    "year_change": "log1p(if(abs(yoy_pct) > 1000, 1000, abs(yoy_pct)))",
    "rolling_change": "log1p(if(abs(rolling_pct) > 1000, 1000, abs(rolling_pct)))",
    "deviation": "log1p(if(abs(zscore) > 50, 50, abs(zscore)))",
    "direction": "signum(rolling_pct)",
    "size": "log1p(abs(value))",
    "postings": "log1p(line_count)",
    "lacks_kpi": "value IS NULL",
    "lacks_year": "yoy_pct IS NULL",
    "lacks_deviation": "zscore IS NULL",
}

SCORE_STEPS = 100_000
"""Number of score bins used to compute the ROC curve, which bounds the number of points on it."""


def build_examples(register: DataFrame, signals: DataFrame) -> DataFrame:
    """Build point-in-time features for each registered anomaly, with the analyst's decision, if any, as ``label``."""
    return (
        register.select("anomaly_id", *KPI_KEY, "status")
        .join(signals, KPI_KEY, "left")
        .selectExpr(
            "anomaly_id",
            "month",
            "metric_name",
            "status",
            f"CASE status WHEN '{CONFIRMED}' THEN 1d WHEN '{MUTED}' THEN 0d END AS label",
            *(
                f"coalesce(double({expression}), 0d) AS {name}"
                for name, expression in FEATURES.items()
            ),
        )
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the labelled examples. Return ``None`` unless both classes are present."""
    labelled = examples.where("label IS NOT NULL")
    if labelled.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(
        inputCols=[*FEATURES, "metric_name"], outputCol="features", numFeatures=1024
    )
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.05, tol=1e-4)]).fit(
        labelled
    )


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``confirm_score``, the predicted probability of confirmation, or 0.5 if ``model`` is ``None``."""
    if model is None:
        return examples.withColumn("confirm_score", F.lit(0.5))
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("confirm_score")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return a ``model_quality`` row with the ROC AUC of the labelled rows, giving ties half credit."""
    score_bins = (
        scored.where("label IS NOT NULL")
        .groupBy(F.floor(F.col("confirm_score") * SCORE_STEPS).alias("step"))
        .agg(F.sum("label").alias("confirmed"), F.expr("sum(1 - label) AS muted"))
    )
    cumulative_muted = F.sum("muted").over(Window.orderBy("step"))
    return score_bins.withColumn(
        "muted_below", cumulative_muted - F.col("muted") / 2
    ).selectExpr(
        "'triage_scoring' AS model",
        "'area_under_roc' AS measure",
        "try_divide(sum(confirmed * muted_below), sum(confirmed) * sum(muted)) AS score",
        "0.5d AS baseline_score",
        "bigint(coalesce(sum(confirmed + muted), 0)) AS scored_rows",
    )
