SELECT company_id, account_code, account_name, count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS amount_total,
       min(month) AS first_month, max(month) AS last_month,
       sum(abs(amount)) / nullif(max(volume), 0) AS share_of_ledger
FROM (SELECT *, sum(abs(amount)) OVER (PARTITION BY company_id) AS volume FROM ledger_lines)
WHERE line_id NOT IN (SELECT line_id FROM {{tagged_lines}})
GROUP BY 1, 2, 3
