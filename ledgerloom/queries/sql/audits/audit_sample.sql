SELECT line_id, company_id, tx_date, amount, count(*)::INT AS hits, running::DECIMAL(18, 2) AS running_total
FROM (
    SELECT *, unnest(generate_series(1, 25)) AS point
    FROM (
        SELECT *, sum(abs(amount)) OVER (PARTITION BY company_id ORDER BY tx_date, line_id) AS running,
               sum(abs(amount)) OVER (PARTITION BY company_id) AS volume
        FROM ledger_lines
    )
)
WHERE (2 * point - 1) * volume > 50 * (running - abs(amount)) AND (2 * point - 1) * volume <= 50 * running
GROUP BY ALL
