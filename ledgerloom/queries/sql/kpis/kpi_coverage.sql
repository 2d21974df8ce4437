SELECT company_id, metric_name, count(*) AS months, min(month) AS first_month, max(month) AS last_month,
       date_diff('month', min(month), max(month)) + 1 - count(*) AS missing_months
FROM {{kpi_sums}}
GROUP BY 1, 2
