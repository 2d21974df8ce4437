SELECT company_id, month, metric_name,
       (row_number() OVER (PARTITION BY company_id, month, metric_name ORDER BY abs(amount) DESC, line_id))::INT
           AS evidence_rank,
       * EXCLUDE (company_id, month, metric_name)
FROM {{anomaly_transactions}}
QUALIFY evidence_rank <= 10
