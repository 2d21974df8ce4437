SELECT company_id, month, coalesce(kpi_rows, 0) AS kpi_rows, coalesce(anomalies, 0) AS anomalies,
       coalesce(contributors, 0) AS contributors, k.kpi_rows IS NOT NULL AS complete
FROM (
    SELECT company_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM ledger_lines GROUP BY 1
)
LEFT JOIN (
    SELECT company_id, month, count(*) AS kpi_rows, count(detection_reason) AS anomalies FROM {{judged_kpis}} GROUP BY ALL
) k USING (company_id, month)
LEFT JOIN (
    SELECT company_id, month, count(*) AS contributors FROM {{anomaly_contributors}} GROUP BY ALL
) USING (company_id, month)
