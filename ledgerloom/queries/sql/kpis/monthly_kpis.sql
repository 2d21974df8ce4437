SELECT company_id, month, metric_name, value, description, is_revenue
FROM {{kpi_sums}} JOIN metric_catalog USING (metric_name)
