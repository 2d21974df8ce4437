SELECT report_id, r.company_id, status, count(line_id) > 0 AS has_lines, count(line_id) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_total,
       count(*) FILTER (tx_date NOT BETWEEN period_start AND period_end) AS lines_outside_period,
       count(line_id) > 0 AND status != 'processed' AS status_mismatch
FROM raw_reports r LEFT JOIN ledger_lines ON source_report_id = report_id
GROUP BY 1, 2, 3
