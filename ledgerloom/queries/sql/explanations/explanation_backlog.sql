SELECT company_id, month, metric_name,
       (row_number() OVER (PARTITION BY company_id ORDER BY month, round(severity_score, 6) DESC, metric_name))::INT
           AS list_rank,
       severity_score, count(*) OVER (PARTITION BY company_id) AS backlog
FROM {{unexplained_anomalies}}
QUALIFY list_rank <= 50
