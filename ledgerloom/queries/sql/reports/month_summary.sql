SELECT company_id, month, count(*) AS total_metrics, count(severity_rank) AS total_anomalies,
       count(*) FILTER (d.pct_change > 0) AS positive_anomalies,
       total_anomalies - positive_anomalies AS negative_anomalies
FROM {{metrics_overview}} LEFT JOIN {{anomaly_details}} d USING (company_id, month, metric_name)
GROUP BY 1, 2
