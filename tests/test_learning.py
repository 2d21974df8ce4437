"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from math import isfinite
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ledgerloom import STANDARD_CATALOG, Analysis, Warehouse, tables
from ledgerloom.learning import forecast, peer_groups, posting_scores
from ledgerloom.queries import learned
from tests.support import (
    diff_results,
    make_df,
    make_line,
    month,
    make_monthly_lines,
    records,
    make_registered_anomaly,
    make_kpi_series,
    values,
)


def read_model_quality(spark, warehouse_dir):
    return Warehouse(spark, str(warehouse_dir)).read(tables.MODEL_QUALITY).first()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_account_suggestions_outperform_coa_name_lookup_baseline(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    labelled_rows = records(
        Warehouse.over(spark, data_dir)
        .read(tables.LEDGER_LINES)
        .where("account_name != ''")
    )
    account_counts = defaultdict(Counter)
    for row in sorted(labelled_rows, key=lambda row: row["account_name"]):
        if row["tx_date"] < date(2024, 7, 1):
            for coa_name in (row["coa_name"] or "", None):
                account_counts[coa_name][row["account_name"]] += 1
    holdout_rows = [row for row in labelled_rows if row["tx_date"] >= date(2024, 7, 1)]
    baseline_accuracy = mean(
        (account_counts[row["coa_name"] or ""] or account_counts[None]).most_common(1)[
            0
        ][0]
        == row["account_name"]
        for row in holdout_rows
    )

    suggestions = learned.account_suggestion(spark, data_dir, str(tmp_path))
    predicted_accounts = dict(values(suggestions, "line_id", "suggested_account"))
    accuracy = mean(
        predicted_accounts[row["line_id"]] == row["account_name"]
        for row in holdout_rows
    )
    assert accuracy > max(baseline_accuracy, 0.95)
    assert set(predicted_accounts.values()) <= set(account_counts[None])
    assert all(0 <= confidence <= 1 for confidence in values(suggestions, "confidence"))
    quality = read_model_quality(spark, tmp_path)
    assert (quality.score, quality.baseline_score) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_unseen_lines_get_majority_account_or_null_without_training_data(
    spark, data_with
):
    unseen_line = make_line(
        -5, account_name="", company_id="new", coa_name="never seen"
    )
    data_dir = data_with(
        ledger_lines=[
            make_line(1),
            make_line(1),
            make_line(1, account_name="Travel"),
            unseen_line,
        ]
    )
    assert values(
        learned.account_suggestion(spark, data_dir), "role", "suggested_account"
    ) == [("unlabelled", "Marketing")]
    untrained_suggestions = learned.account_suggestion(
        spark, data_with(ledger_lines=[unseen_line])
    )
    assert values(untrained_suggestions, "suggested_account", "confidence") == [
        (None, None)
    ]


def test_triage_scores_separate_confirmed_from_muted(spark, large_data, tmp_path):
    scored_df = learned.triage_scoring(spark, large_data, str(tmp_path))
    confirmed_scores, muted_scores = (
        np.array(values(scored_df.where(f"status = '{status}'"), "confirm_score"))
        for status in ("confirmed", "muted")
    )
    auc = (np.sign(confirmed_scores[:, None] - muted_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert read_model_quality(spark, tmp_path).score == pytest.approx(auc, abs=1e-3)
    (model_path,) = (tmp_path / "models" / "triage_scoring").iterdir()
    assert len(PipelineModel.load(str(model_path)).stages) == 2


def test_triage_scores_have_no_temporal_or_label_leakage(spark, data_with):
    history = [
        make_registered_anomaly(
            number, number, "confirmed" if number % 4 == 0 else "muted"
        )
        for number in range(2, 24)
    ]
    amounts = [900 if number % 4 == 0 else 100 for number in range(1, 29)]

    def compute_scores(future_amounts, status):
        register = [
            *history,
            make_registered_anomaly(27, 27, status),
            make_registered_anomaly(28, 28),
            make_registered_anomaly(99, 28, metric_name="other"),
        ]
        data_dir = data_with(
            ledger_lines=make_monthly_lines(amounts + future_amounts),
            anomaly_register=register,
        )
        return dict(
            values(
                learned.triage_scoring(spark, data_dir), "anomaly_id", "confirm_score"
            )
        )

    scores = compute_scores([], "open")
    assert scores[28] > scores[27] and 0 < scores[99] < 1
    assert compute_scores([5000, 1], "confirmed") == pytest.approx(scores)


def test_single_class_training_data_gives_neutral_triage_score(spark, data_with):
    data_dir = data_with(
        anomaly_register=[
            make_registered_anomaly(1, 1, "muted"),
            make_registered_anomaly(2, 30, "confirmed"),
        ]
    )
    assert values(
        learned.triage_scoring(spark, data_dir), "anomaly_id", "confirm_score"
    ) == [(2, 0.5)]


def test_forecasts_outperform_last_value_baseline(spark, large_data, tmp_path):
    scored_rows = [
        row
        for row in records(learned.kpi_forecast(spark, large_data, str(tmp_path)))
        if row["actual"]
    ]
    errors = [
        median(
            abs(float(row[prediction_col]) / float(row["actual"]) - 1)
            for row in scored_rows
        )
        for prediction_col in ("forecast", "last_value")
    ]
    assert len(scored_rows) > 1000 and errors[0] < errors[1]
    quality = read_model_quality(spark, tmp_path)
    assert [quality.score, quality.baseline_score] == pytest.approx(errors, rel=0.01)


def test_forecasts_do_not_depend_on_partitioning_or_future_months(spark, medium_data):
    kpis = Analysis(Warehouse.over(spark, medium_data)).with_pinned_kpis().kpis
    variants = (kpis, kpis.where("month < '2024-10-01'").repartition(7))
    full_result, truncated_result = (
        values(forecast.forecast(df, date(2024, 10, 1)), *tables.KPI_KEY, "forecast")
        for df in variants
    )
    assert full_result == truncated_result != []


def test_forecasts_handle_edge_case_series_without_temporal_leakage(spark):
    histories = {
        "constant": [5] * 14,
        "zero": [0] * 14,
        "negative": [-number for number in range(1, 15)],
        "gaps": [7, None, None, *[7] * 11],
        "short": [None] * 3 + [1] * 11,
        "stopped": [1] * 13 + [None],
    }

    def run_forecast(future_values):
        rows = [
            row
            for name, history in histories.items()
            for row in make_kpi_series(history + future_values, name)
        ]
        return forecast.forecast(make_df(spark, tables.MONTHLY_KPIS, rows), month(15))

    predictions = values(run_forecast([]), "metric_name", "month", "forecast")
    assert Counter(name for name, _, _ in predictions) == dict.fromkeys(
        ["constant", "zero", "negative", "gaps"], 3
    )
    assert all(isfinite(estimate) for _, _, estimate in predictions)
    assert predictions[0] == ("constant", month(15), 5)
    assert (
        values(run_forecast([999, None, 1]), "metric_name", "month", "forecast")
        == predictions
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_halve_variance_and_do_not_depend_on_partitioning(
    spark, data_root, scale
):
    kpis = Analysis(Warehouse.over(spark, str(data_root / scale))).kpis
    mixes = peer_groups.compute_expense_mixes(
        kpis, STANDARD_CATALOG.total_members()["total_expenses"]
    )
    points = {
        company_id: np.array(mix)
        for company_id, mix in values(mixes, "company_id", "mix")
    }
    assignments = records(peer_groups.cluster_peer_groups(mixes)[0])
    for group in {row["peer_group"] for row in assignments}:
        group_rows = [row for row in assignments if row["peer_group"] == group]
        centroid = np.mean([points[row["company_id"]] for row in group_rows], axis=0)
        assert 0 <= group <= 5 and {row["group_size"] for row in group_rows} == {
            len(group_rows)
        }
        assert [row["distance"] for row in group_rows] == pytest.approx(
            [np.linalg.norm(points[row["company_id"]] - centroid) for row in group_rows]
        )
    all_points = np.array(list(points.values()))
    assert (
        sum(row["distance"] ** 2 for row in assignments)
        <= ((all_points - all_points.mean(axis=0)) ** 2).sum() / 2
    )
    assert (
        diff_results(
            records(peer_groups.cluster_peer_groups(mixes.repartition(5))[0]),
            assignments,
        )
        == []
    )


def test_clustering_groups_equal_mixes_and_excludes_companies_without_expenses(
    spark, data_with, tmp_path
):
    lines = [
        make_line(1, company_id="a"),
        make_line(-50, company_id="b"),
        make_line(3, account_name="Travel", company_id="c"),
    ]
    zero_expense_lines = [make_line(0, company_id="idle")]
    clusters_df = learned.company_peer_clusters(
        spark, data_with(ledger_lines=lines + zero_expense_lines), str(tmp_path)
    )
    assert values(clusters_df, "company_id", "peer_group", "distance") == [
        ("a", 0, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]
    stored_df = (
        Warehouse(spark, str(tmp_path)).read(tables.PEER_GROUP_MIXES).where("share > 0")
    )
    assert values(stored_df, "peer_group", "metric_name") == [
        (0, "marketing"),
        (1, "travel_expenses"),
    ]
    assert learned.company_peer_clusters(
        spark, data_with(ledger_lines=zero_expense_lines)
    ).isEmpty()


def test_injected_outliers_get_highest_scores(spark):
    rng = random.Random(17)

    def make_posting(number, **overrides):
        fields = {
            "amount": round(rng.gauss(1000, 50), 2),
            "tx_date": month(number % 24 + 1).replace(day=3),
        }
        return make_line(
            **fields
            | {"description": f"Agency {'AB'[number % 2]} no {number}"}
            | overrides
        )

    outliers = {
        "amount": make_posting(1, amount=100_000),
        "account": make_posting(2, account_name="Travel"),
        "counterparty": make_posting(3, description="Stranger"),
        "date": make_posting(4, tx_date=date(2022, 5, 29)),
    }
    other_company_lines = [
        make_posting(5, amount=100_000, company_id="big"),
        make_line(0, company_id="tiny", account_name=""),
    ]
    lines = [*map(make_posting, range(400)), *outliers.values(), *other_company_lines]
    scored_rows = sorted(
        records(
            posting_scores.score_postings(make_df(spark, tables.LEDGER_LINES, lines))
        ),
        key=lambda row: -row["score"],
    )
    assert len(scored_rows) == len(lines) and all(
        isfinite(row["score"]) and row["score"] >= 0 for row in scored_rows
    )
    assert {row["main_factor"]: row["line_id"] for row in scored_rows[:4]} == {
        name: row["line_id"] for name, row in outliers.items()
    }
