"""Queries that train models on historical data and score later data. Evaluation metrics go to ``model_quality``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.catalog import TOTAL_EXPENSES
from ledgerloom.learning import account_suggestion as accounts
from ledgerloom.learning import forecast, peer_groups, posting_scores
from ledgerloom.learning import triage_scoring as triage
from ledgerloom.operators.detection import with_signals
from ledgerloom.plans.analysis import Analysis
from ledgerloom.session import materialize
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import KPI_KEY


def account_suggestion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a model mapping postings to reporting accounts, and suggest one for each line outside the training set.

    The model is stored in ``account_rules`` so that later loads can apply it.
    """
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        lines = tx.read(tables.LEDGER_LINES)
        is_training = (F.col("tx_date") < train_before) & (F.col("account_name") != "")
        tx.replace(tables.ACCOUNT_RULES, accounts.train(lines.where(is_training)))
        suggestions = accounts.suggest_accounts(
            lines.where(~is_training), tx.read(tables.ACCOUNT_RULES)
        )
        suggestions = materialize(suggestions, "account-suggestions")
        tx.upsert(tables.MODEL_QUALITY, accounts.evaluate(suggestions))
    role_expr = "if(account_name = '', 'unlabelled', 'held_out') AS role"
    return suggestions.selectExpr(
        "line_id", role_expr, "suggested_account", "confidence"
    )


def triage_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on past triage decisions to predict confirmation, and score registered anomalies from ``train_before`` on.

    The model is saved as a Spark ML pipeline in a new directory under the warehouse's ``models/triage_scoring``.
    """
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        examples = triage.build_examples(
            tx.read(tables.ANOMALY_REGISTER), with_signals(Analysis(tx).kpis)
        )
        examples = materialize(examples, "triage-examples")
        model = triage.train(examples.where(F.col("month") < train_before))
        if model is not None:
            model.save(tx.warehouse.new_path("models/triage_scoring"))
        scored = triage.score(examples.where(F.col("month") >= train_before), model)
        tx.upsert(tables.MODEL_QUALITY, triage.quality(scored))
    return scored.select("anomaly_id", "status", "confirm_score")


def kpi_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: date = date(2024, 10, 1),
) -> DataFrame:
    """Forecast three months from ``first_month`` for each KPI with enough history, including actual and last values."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        kpis = materialize(Analysis(tx).kpis.select(*KPI_KEY, "value"), "kpis")
        forecasts = materialize(forecast.forecast(kpis, first_month), "forecasts")
        tx.upsert(tables.MODEL_QUALITY, forecast.quality(forecasts))
    return forecasts


def company_peer_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 6,
) -> DataFrame:
    """Cluster companies by expense mix. Each cluster's mean mix is stored in ``peer_group_mixes``."""
    with Warehouse.over(spark, data_dir, out_dir).transaction() as tx:
        analysis = Analysis(tx)
        expense_metrics = analysis.catalog.total_members()[TOTAL_EXPENSES]
        assignments, centroids = peer_groups.cluster_peer_groups(
            peer_groups.compute_expense_mixes(analysis.kpis, expense_metrics),
            num_clusters,
        )
        shares = F.explode(
            F.map_from_arrays(F.lit(expense_metrics).cast("array<string>"), "mean_mix")
        )
        tx.replace(
            tables.PEER_GROUP_MIXES,
            centroids.select("*", shares.alias("metric_name", "share")),
        )
    return assignments


def unusual_posting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every line by how unusual its account, counterparty, date and amount are for its company."""
    return posting_scores.score_postings(
        Warehouse.over(spark, data_dir).read(tables.LEDGER_LINES)
    )
