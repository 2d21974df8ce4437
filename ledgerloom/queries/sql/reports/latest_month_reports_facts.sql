-- Without the Markdown, whose wording is free.
SELECT company_id, language, month, anomalies, source,
       'report_' || slug || '_' || strftime(month, '%Y-%m') || '_2025-04-30_' || language || '.md' AS file_name
FROM {{executive_documents}}
JOIN {{company_slugs}} USING (company_id)
JOIN (SELECT company_id, max(month) AS month FROM {{kpi_sums}} GROUP BY 1) USING (company_id, month)
