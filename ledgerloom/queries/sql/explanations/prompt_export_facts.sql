-- Without the document, whose layout is free.
SELECT company_id, month, company_name, month_name || ' ' || year(month) AS month_label_tr,
       coalesce(list(metric_name ORDER BY severity_rank) FILTER (metric_name IS NOT NULL), []) AS metric_names,
       2 * count(metric_name) + 1 AS prompt_count
FROM (SELECT DISTINCT company_id, month, company_name FROM {{resolved_requests}} WHERE outcome = 'ok')
JOIN {{turkish_months}} ON month_of_year = month(month)
LEFT JOIN {{anomalies_for_month}} USING (company_id, month)
GROUP BY 1, 2, 3, 4
