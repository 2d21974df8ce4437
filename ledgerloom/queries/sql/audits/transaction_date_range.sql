SELECT company_id, min(tx_date) AS first_date, max(tx_date) AS last_date, count(line_id) AS line_count
FROM companies LEFT JOIN ledger_lines USING (company_id)
GROUP BY 1
