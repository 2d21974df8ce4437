-- Without the document, whose layout is free.
SELECT request_id, outcome, month, company_name, business_model, month_name || ' ' || year(month) AS month_label_tr,
       coalesce(total_metrics, 0) AS total_metrics, coalesce(total_anomalies, 0) AS total_anomalies,
       coalesce(positive_anomalies, 0) AS positive_anomalies, coalesce(negative_anomalies, 0) AS negative_anomalies,
       coalesce(metrics, []) AS anomaly_metrics, if(no_highlights, NULL, source) AS report_source
FROM {{resolved_requests}}
JOIN {{turkish_months}} ON month_of_year = month(month)
LEFT JOIN {{month_summary}} USING (company_id, month)
LEFT JOIN (
    SELECT company_id, month, list(metric_name ORDER BY severity_rank) AS metrics FROM {{anomalies_for_month}} GROUP BY 1, 2
) USING (company_id, month)
LEFT JOIN (SELECT DISTINCT company_id, month, source FROM {{executive_documents}}) USING (company_id, month)
WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT request_id, outcome FROM {{resolved_requests}} WHERE outcome != 'ok'
