SELECT company_id, month, metric_name,
       (row_number() OVER (PARTITION BY company_id ORDER BY month DESC, round(severity_score, 6) DESC, metric_name))::INT
           AS list_rank,
       prev_value, curr_value, pct_change, severity_score
FROM {{detect_anomalies}} LEFT JOIN anomaly_register USING (company_id, month, metric_name)
WHERE coalesce(status, 'open') = 'open'
QUALIFY list_rank <= 100
