from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction
from statistics import mean, stdev

import pytest

from ledgerloom import Thresholds
from ledgerloom.operators import detection, outliers
from ledgerloom.tables import KPI_KEY, MONTHLY_KPIS
from tests.support import diff_results, make_df, month, records, make_kpi_series, values


def detect(spark, amounts, thresholds=Thresholds()):
    return detection.detect_anomalies(
        make_df(spark, MONTHLY_KPIS, make_kpi_series(amounts)), thresholds
    )


@pytest.fixture(scope="module")
def random_series():
    """Generate KPI series with gaps, zeros, sign changes, spikes, constant runs, integers and very large values."""
    rng = random.Random(7)
    samplers = [
        lambda: rng.choice([0, 75, 100, 100, 100, 125, 130, 200, -100, None]),
        lambda: round(rng.gauss(1000, 80) * rng.choice([1] * 20 + [2, 10, 100]), 2),
        lambda: Decimal("9000000000000000")
        + rng.choice([0] * 15 + [Decimal("0.01"), Decimal("0.3")]),
        lambda: rng.choice([50] * 25 + [51, 500]),
    ]
    all_series = [
        make_kpi_series(
            [samplers[n % 4]() for _ in range(rng.randint(1, 60))], company_id=f"c{n}"
        )
        for n in range(200)
    ]
    return [rows for rows in all_series if rows]


def make_kpis_df(spark, random_series):
    return make_df(
        spark, MONTHLY_KPIS, [row for rows in random_series for row in rows]
    ).select(*KPI_KEY, "value")


def percent_change(value, baseline):
    return (value - baseline) / abs(baseline) * 100 if baseline else None


@pytest.mark.parametrize(
    ("amounts", "reason", "severity"),
    [
        ([100] + [130] * 12, "yoy", 30),
        ([100] * 12 + [200], "yoy_and_rolling", 100),
        ([100, 100, 200, 100], "rolling", 25),
        ([100000, 105000, 110000], "zscore", 31.8198),
        ([30000, 32000, 80000], "rolling", 519.7235),
        ([1000.10, 1000.20, 1000.30, 1000.40], "zscore", 30),
        ([100, None, 200], "rolling", 100),
        ([-100, -50], "rolling", 50),
    ],
)
def test_flags_last_month_with_expected_reason_and_severity(
    spark, amounts, reason, severity
):
    latest_anomaly = max(records(detect(spark, amounts)), key=lambda row: row["month"])
    assert (latest_anomaly["month"], latest_anomaly["detection_reason"]) == (
        month(len(amounts)),
        reason,
    )
    assert latest_anomaly["severity_score"] == pytest.approx(severity, abs=1e-4)


@pytest.mark.parametrize(
    "amounts", [[100], [0, 100], [100, 124.99], [0.1] * 20, [100, 100, 100.01]]
)
def test_no_anomalies_below_thresholds_or_without_baseline(spark, amounts):
    assert detect(spark, amounts).isEmpty()


def test_thresholds_are_configurable_and_exact(spark):
    assert values(
        detect(spark, [1000, 1101], Thresholds(rolling=10.1)), "detection_reason"
    ) == ["rolling"]
    assert detect(spark, [1000, 1100.99], Thresholds(rolling=10.1)).isEmpty()
    assert detect(spark, [100000, 105000, 110000], Thresholds(zscore=2.2)).isEmpty()
    with pytest.raises(ValueError):
        Thresholds(yoy=-1)


def test_detection_matches_exact_arithmetic(spark, random_series):
    expected = []
    for rows in random_series:
        amounts = [Fraction(row["value"]) for row in rows]
        for index, (row, value) in enumerate(zip(rows, amounts)):
            window = amounts[max(index - 6, 0) : index]
            yoy = (
                abs(percent_change(value, amounts[index - 12]) or 0)
                if index >= 12
                else 0
            )
            rolling = (
                abs(percent_change(value, mean(window[-3:])) or 0) if window else 0
            )
            zscore = (
                abs(value - mean(window)) / stdev(window) if len(set(window)) > 1 else 0
            )
            rule_matches = (
                yoy >= 30 and rolling >= 25,
                yoy >= 30,
                rolling >= 25,
                round(zscore, 9) >= 2,
            )
            if any(rule_matches):
                severity = float(max(yoy, rolling, 15 * zscore))
                reason = detection.REASONS[rule_matches.index(True)]
                expected.append(
                    {column: row[column] for column in KPI_KEY}
                    | {"severity_score": severity, "detection_reason": reason}
                )
    anomalies_df = detection.detect_anomalies(
        make_kpis_df(spark, random_series).repartition(5)
    )
    assert {row["detection_reason"] for row in expected} == set(detection.REASONS)
    assert diff_results(records(anomalies_df.select(*expected[0])), expected) == []


def test_threshold_sweep_matches_individual_detection_runs(spark, random_series):
    kpis_df = make_kpis_df(spark, random_series)
    for row in detection.sweep_thresholds(
        kpis_df, [10, 30], [12.5], [1.5, 3]
    ).collect():
        thresholds = Thresholds(
            row.yoy_threshold, float(row.rolling_threshold), float(row.z_threshold)
        )
        assert row.anomalies == detection.detect_anomalies(kpis_df, thresholds).count()
        assert (
            row.anomalies == row.by_both + row.by_yoy + row.by_rolling + row.by_zscore
        )


def test_missing_month_ends_anomaly_episode(spark):
    episodes_df = detection.merge_consecutive_anomalies(
        detect(spark, [100, 200, 600, None, 5000])
    )
    assert values(
        episodes_df, "start_month", "month_count", "peak_month", "value_total"
    ) == [
        (month(2), 2, month(3), 800),
        (month(5), 1, month(5), 5000),
    ]


def test_clean_baseline_excludes_spikes_and_adapts_to_level_shifts(spark):
    def collect_flags(amounts):
        scored_df = outliers.flag_with_clean_baseline(
            make_df(spark, MONTHLY_KPIS, make_kpi_series(amounts))
        )
        return [flagged for _, flagged in values(scored_df, "month", "flagged")]

    assert collect_flags([100, 100, 300, 100]) == [False, False, True, False]
    assert collect_flags([100, 300, 300, 300, 300, 300]) == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_clean_baseline_matches_python_reference(spark, random_series):
    expected = []
    for rows in random_series:
        scored_rows = []
        for row in rows:
            baseline_values = [
                Fraction(prior_row["value"])
                for prior_row in scored_rows[-3:]
                if not prior_row["flagged"]
            ]
            deviation = (
                percent_change(Fraction(row["value"]), mean(baseline_values))
                if baseline_values
                else None
            )
            score_fields = {
                "baseline_rows": len(baseline_values),
                "baseline": float(mean(baseline_values)) if baseline_values else None,
                "deviation_pct": None if deviation is None else float(deviation),
                "flagged": abs(deviation or 0) >= 25,
            }
            scored_rows.append(row | score_fields)
        expected += scored_rows
    assert (
        diff_results(
            records(
                outliers.flag_with_clean_baseline(make_kpis_df(spark, random_series))
            ),
            expected,
        )
        == []
    )


def test_sigma_clipping_matches_python_reference(spark, random_series):
    expected = []
    for remaining_rows in random_series:
        removed_rows, iteration = [], 0
        while (
            len(set(amounts := [Fraction(row["value"]) for row in remaining_rows])) > 1
        ):
            iteration, mean_amount, stddev = (
                iteration + 1,
                mean(amounts),
                stdev(amounts),
            )
            zscores = [float(amount - mean_amount) / stddev for amount in amounts]
            if max(round(abs(zscore), 9) for zscore in zscores) <= 3:
                break
            scored_rows = [
                (row, zscore, round(abs(zscore), 9) > 3)
                for row, zscore in zip(remaining_rows, zscores)
            ]
            removed_rows += [
                row | {"removed_in": iteration, "zscore": zscore}
                for row, zscore, is_outlier in scored_rows
                if is_outlier
            ]
            remaining_rows = [
                row for row, _, is_outlier in scored_rows if not is_outlier
            ]
        expected += [
            row | {"clean_mean": float(mean(amounts)), "clean_stddev": stdev(amounts)}
            for row in removed_rows
        ]
    assert max(row["removed_in"] for row in expected) > 2
    assert any(row["clean_stddev"] == 0 for row in expected)
    assert (
        diff_results(
            records(outliers.sigma_clip_outliers(make_kpis_df(spark, random_series))),
            expected,
        )
        == []
    )
