SELECT report_id, company_id,
       CASE WHEN r.status != 'pending' OR old_lines > 0 THEN 'skipped' WHEN is_bad THEN 'failed' ELSE 'loaded' END AS action,
       CASE action WHEN 'skipped' THEN r.status WHEN 'failed' THEN 'error' ELSE 'processed' END AS status,
       coalesce(new_lines, 0) AS lines_added,
       coalesce(new_amount, 0)::DECIMAL(38, 2) AS amount_added,
       coalesce(old_lines, new_lines, 0) AS line_count
FROM raw_reports r
LEFT JOIN (SELECT DISTINCT report_id, true AS is_bad FROM {{report_problems}}) USING (report_id)
LEFT JOIN (SELECT source_report_id AS report_id, count(*) AS old_lines FROM ledger_lines GROUP BY 1) USING (report_id)
LEFT JOIN (
    SELECT source_report_id AS report_id, count(*) AS new_lines, sum(amount) AS new_amount
    FROM {{normalize_transactions}} GROUP BY 1
) USING (report_id)
