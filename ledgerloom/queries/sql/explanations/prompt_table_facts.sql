-- Without the prompts, whose wording is free.
SELECT company_id, month, metric_name, unnest(['highlight', 'detection']) AS kind, 1::BIGINT AS anomaly_count
FROM {{detect_anomalies}}
UNION ALL
SELECT company_id, month, '', 'executive', count(*) FROM {{detect_anomalies}} GROUP BY 1, 2
