SELECT company_id, metric_name, start_month, max(month) AS end_month, count(*)::INT AS month_count,
       first(month ORDER BY round(severity_score, 6) DESC, month) AS peak_month,
       first(severity_score ORDER BY round(severity_score, 6) DESC, month) AS peak_severity,
       sum(curr_value)::DECIMAL(18, 2) AS value_total
FROM (
    SELECT *, max(month) FILTER (starts) OVER (PARTITION BY company_id, metric_name ORDER BY month) AS start_month
    FROM (
        SELECT *, lag(month) OVER (PARTITION BY company_id, metric_name ORDER BY month)
                  IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
        FROM {{detect_anomalies}}
    )
)
GROUP BY 1, 2, 3
