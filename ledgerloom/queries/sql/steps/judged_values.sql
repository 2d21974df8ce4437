-- The rows of the input kpi_values with their baselines, signals, severity and reason.
SELECT *,
       (value - prev_value)::DOUBLE * 100 / nullif(abs(prev_value), 0) AS mom_pct,
       (value - yoy_value)::DOUBLE * 100 / nullif(abs(yoy_value), 0) AS yoy_pct,
       (n3 * value - sum3)::DOUBLE * 100 / nullif(abs(sum3), 0) AS rolling_pct,
       (n6 * value - sum6)::DOUBLE / n6 / nullif(rolling_6m_stddev, 0) AS zscore,
       greatest(abs(yoy_pct), abs(rolling_pct), 15 * abs(zscore), 0) AS severity_score,
       abs(value::DECIMAL(30, 2) - nullif(yoy_value, 0)) * 100 AS yoy_excess,
       abs(n3 * value - nullif(sum3, 0)) * 100 AS rolling_excess,
       CASE WHEN yoy_excess >= 30 * abs(yoy_value) AND rolling_excess >= 25 * abs(sum3) THEN 'yoy_and_rolling'
            WHEN yoy_excess >= 30 * abs(yoy_value) THEN 'yoy'
            WHEN rolling_excess >= 25 * abs(sum3) THEN 'rolling'
            WHEN round(abs(zscore), 9) >= 2 THEN 'zscore' END AS detection_reason
FROM (
    SELECT *,
           lag(month) OVER series AS prev_month,
           lag(value) OVER series AS prev_value,
           lag(value, 12) OVER series AS yoy_value,
           sum(value) OVER three AS sum3, count(value) OVER three AS n3, avg(value) OVER three AS rolling_3m_avg,
           sum(value) OVER six AS sum6, count(value) OVER six AS n6, avg(value) OVER six AS rolling_6m_avg,
           sqrt((n6 * sum((value * 100)::HUGEINT * (value * 100)::HUGEINT) OVER six
                 - (sum6 * 100)::HUGEINT * (sum6 * 100)::HUGEINT) / nullif(n6 * (n6 - 1), 0)) / 100 AS rolling_6m_stddev
    FROM kpi_values
    WINDOW series AS (PARTITION BY company_id, metric_name ORDER BY month),
           three AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           six AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
