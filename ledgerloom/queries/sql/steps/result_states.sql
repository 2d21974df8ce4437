-- Every KPI with its value, its reason and the set of its contributors.
SELECT company_id, month, metric_name, value, detection_reason, coalesce(contributors, []) AS contributors
FROM {{judged_kpis}}
LEFT JOIN (
    SELECT company_id, month, metric_name, list({label: label, amount: amount} ORDER BY label) AS contributors
    FROM {{anomaly_contributors}} GROUP BY ALL
) USING (company_id, month, metric_name)
