-- The tagged lines of the anomalous KPIs.
SELECT * FROM {{tagged_lines}} SEMI JOIN {{detect_anomalies}} USING (company_id, month, metric_name)
