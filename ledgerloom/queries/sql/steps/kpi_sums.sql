-- The value of every KPI and the lines behind it.
SELECT company_id, month, metric_name, sum(amount)::DECIMAL(18, 2) AS value, count(*) AS line_count,
       max(tx_date) AS last_tx_date
FROM {{tagged_lines}}
GROUP BY ALL
