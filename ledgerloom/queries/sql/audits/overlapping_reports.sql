WITH postings AS (
    SELECT source_report_id, amount, count(*) AS copies,
           json_array(tx_date, account_code, account_name, coa_code, coa_name, description, customer_name) AS posting
    FROM ledger_lines
    GROUP BY ALL
)
SELECT a.report_id AS first_report_id, b.report_id AS second_report_id, a.company_id,
       (least(a.period_end, b.period_end) - greatest(a.period_start, b.period_start) + 1)::INT AS overlap_days,
       coalesce(shared.lines, 0)::BIGINT AS shared_lines, coalesce(shared.amount, 0)::DECIMAL(18, 2) AS shared_amount
FROM raw_reports a
JOIN raw_reports b ON a.company_id = b.company_id AND a.report_id < b.report_id
LEFT JOIN (
    SELECT x.source_report_id AS first_id, y.source_report_id AS second_id,
           sum(least(x.copies, y.copies)) AS lines, sum(least(x.copies, y.copies) * amount) AS amount
    FROM postings x JOIN postings y USING (posting, amount)
    GROUP BY 1, 2
) shared ON first_id = a.report_id AND second_id = b.report_id
WHERE overlap_days > 0
