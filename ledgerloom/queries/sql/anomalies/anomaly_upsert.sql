SELECT company_id, month, metric_name,
       CASE WHEN anomaly_id IS NULL THEN 'inserted' WHEN detection_reason IS NULL THEN 'kept' ELSE 'updated' END AS action,
       anomaly_id AS stored_id, coalesce(status, 'open') AS status,
       coalesce(created_at, TIMESTAMPTZ '2025-04-30 00:00:00+00') AS created_at,
       prev_value, curr_value, pct_change, severity_score, detection_reason
FROM {{detect_anomalies}} FULL JOIN anomaly_register USING (company_id, month, metric_name)
