SELECT line_id, company_id, l.month, account_code, amount, sum(lines)::BIGINT AS history_lines,
       sum(volume) / sum(lines) AS history_mean, abs(amount) / (sum(volume) / sum(lines)) AS ratio
FROM ledger_lines l
JOIN (
    SELECT company_id, account_code, month, count(*) AS lines, sum(abs(amount)) AS volume FROM ledger_lines GROUP BY ALL
) h USING (company_id, account_code)
WHERE date_diff('month', h.month, l.month) BETWEEN 1 AND 6
GROUP BY 1, 2, 3, 4, 5
HAVING sum(lines) >= 10 AND sum(volume) > 0 AND abs(amount) * sum(lines)::BIGINT >= 10 * sum(volume)
