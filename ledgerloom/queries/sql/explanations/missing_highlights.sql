SELECT company_id, month, metric_name,
       (row_number() OVER (ORDER BY round(severity_score, 6) DESC, company_id, month, metric_name))::INT AS list_rank,
       prev_value, curr_value, pct_change, severity_score
FROM {{unexplained_anomalies}}
QUALIFY list_rank <= 100
