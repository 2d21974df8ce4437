WITH labelled AS (
    SELECT *, coalesce(nullif(customer_name, ''), nullif(description, '')) AS label FROM ledger_lines WHERE amount != 0
)
SELECT l.line_id, company_id, label, amount,
       first(e.line_id ORDER BY e.tx_date DESC, e.line_id) AS earlier_line_id,
       min(l.tx_date - e.tx_date)::INT AS days_apart, count(*) AS match_count
FROM labelled l JOIN labelled e USING (company_id, account_code, label, amount)
WHERE l.tx_date - e.tx_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
