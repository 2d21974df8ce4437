SELECT company_id, month, metric_name, report_id, newest.value, whole.value AS additive_value
FROM {{kpi_sums(ledger_lines=newest_report_lines)}} newest
JOIN {{kpi_sums}} whole USING (company_id, month, metric_name)
JOIN (SELECT DISTINCT company_id, source_report_id AS report_id FROM {{newest_report_lines}}) USING (company_id)
