SELECT anomaly_id, label, sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS line_count
FROM {{registered_lines}} JOIN anomaly_register USING (company_id, month, metric_name)
GROUP BY 1, 2
