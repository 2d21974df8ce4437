SELECT company_id, month, metric_name,
       (row_number() OVER (PARTITION BY company_id, month ORDER BY round(severity_score, 6) DESC, metric_name))::INT
           AS severity_rank,
       coalesce(status, 'open') AS status, curr_value, pct_change, severity_score, detection_reason
FROM {{detect_anomalies}} LEFT JOIN anomaly_register USING (company_id, month, metric_name)
