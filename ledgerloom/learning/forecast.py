"""Short-term KPI forecasting.

The series are short and volatile, so no single estimator is reliable. The forecast is the median of five estimates:
the last value; the recent and yearly levels, both scaled by the metric's median growth across companies; and the
same month and same season of the prior year, both scaled by the series' own growth.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number
from ledgerloom.session import materialize
from ledgerloom.tables import KPI_KEY, SERIES_KEY

MIN_HISTORY = 12


def _build_series_profiles(
    history: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Compute levels, seasonal values and yearly growth for series with enough history and a KPI in the last month."""
    months_ahead = range(1, horizon + 1)
    same_month_sql = ", ".join(
        f"max(if(age = {12 - offset}, amount, NULL))" for offset in months_ahead
    )
    same_season_sql = ", ".join(
        f"median(if(abs(age - {12 - offset}) <= 1, amount, NULL))"
        for offset in months_ahead
    )
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("age").rangeBetween(12, 12)
    )
    age = month_number(F.lit(first_month)) - 1 - month_number("month")
    return (
        history.withColumns({"age": age, "amount": F.col("value").cast("double")})
        .withColumn(
            "growth", F.try_divide("amount", F.max("amount").over(prior_year_window))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("months"),
            F.expr("max(if(age = 0, value, NULL)) AS last_value"),
            F.expr("median(if(age < 3, amount, NULL)) AS recent_level"),
            F.expr("median(if(age < 12, amount, NULL)) AS yearly_level"),
            F.expr("median(if(age < 12, growth, NULL)) AS own_growth"),
            F.expr(f"array({same_month_sql}) AS same_month"),
            F.expr(f"array({same_season_sql}) AS same_season"),
        )
        .where(f"months >= {MIN_HISTORY} AND last_value IS NOT NULL")
    )


def _compute_median_growth(profiles: DataFrame) -> DataFrame:
    """Compute the median year-over-year growth for each metric.

    Every series contributes, with its growth clamped to a fixed range and rounded to three decimals. This bounds the
    aggregation state like a quantile sketch, but keeps forecasts deterministic regardless of partitioning.
    """
    median = F.expr(
        "median(rint(least(greatest(own_growth, 0.25), 4) * 1000)) / 1000 AS common_growth"
    )
    return profiles.where("own_growth IS NOT NULL").groupBy("metric_name").agg(median)


def forecast(kpis: DataFrame, first_month: date, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, using only earlier months as history.

    A series needs at least ``MIN_HISTORY`` earlier KPIs, including one for the month just before ``first_month``. Each
    forecast row includes that ``last_value`` and the ``actual`` value, if available.
    """
    profiles = materialize(
        _build_series_profiles(
            kpis.where(F.col("month") < first_month), first_month, horizon
        ),
        "series-profiles",
    )
    # The recent and yearly levels represent their window midpoints, 1 and 5.5 months before the last value.
    estimates_sql = """array_sort(array_compact(array(
        double(last_value),
        recent_level * pow(common_growth, (months_ahead + 1) / 12),
        yearly_level * pow(common_growth, (months_ahead + 5.5) / 12),
        element_at(same_month, months_ahead) * own_growth,
        element_at(same_season, months_ahead) * own_growth
    )))"""
    median_sql = "(estimates[(size(estimates) - 1) DIV 2] + estimates[size(estimates) DIV 2]) / 2"
    # The growth table is safe to broadcast: it has one row per catalogue metric, regardless of ledger size.
    return (
        profiles.join(
            F.broadcast(_compute_median_growth(profiles)), "metric_name", "left"
        )
        .fillna(1.0, "common_growth")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS months_ahead")
        .withColumn(
            "month", F.add_months(F.lit(first_month), F.col("months_ahead") - 1)
        )
        .withColumn("estimates", F.expr(estimates_sql))
        .join(kpis.where(F.col("month") >= first_month), KPI_KEY, "left")
        .selectExpr(
            *KPI_KEY, f"{median_sql} AS forecast", "value AS actual", "last_value"
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return a ``model_quality`` row with the median relative error of the forecast and of a last-value baseline."""
    return forecasts.where("actual != 0").selectExpr(
        "'kpi_forecast' AS model",
        "'median_relative_error' AS measure",
        "percentile_approx(abs(forecast / actual - 1), 0.5) AS score",
        "percentile_approx(abs(double(last_value) / actual - 1), 0.5) AS baseline_score",
        "count(*) AS scored_rows",
    )
