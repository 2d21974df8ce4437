-- The anomalies without a highlight in any language.
SELECT * FROM {{detect_anomalies}} ANTI JOIN anomaly_highlights USING (company_id, month, metric_name)
