SELECT company_id, month, metric_name, value, prev_value,
       (value - prev_value) / nullif(prev_value, 0) * 100 AS pct_change
FROM {{judged_kpis}}
