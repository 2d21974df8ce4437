WITH booked AS (
    SELECT company_id, account_code, coalesce(nullif(customer_name, ''), nullif(description, '')) AS label, month,
           sum(amount) AS amount
    FROM ledger_lines
    GROUP BY ALL
),
absent AS (
    SELECT company_id, account_code, label, (month + INTERVAL 1 MONTH)::DATE AS month
    FROM booked
    QUALIFY booked.month < max(booked.month) OVER (PARTITION BY company_id)
    EXCEPT
    SELECT company_id, account_code, label, month FROM booked
)
SELECT company_id, account_code, label, month, count(*) AS months_before,
       (round(sum(amount * 100) / count(*)) / 100)::DECIMAL(18, 2) AS usual_amount
FROM (
    SELECT a.*, amount
    FROM absent a JOIN booked b USING (company_id, account_code, label)
    WHERE b.month < a.month
    QUALIFY date_diff('month', b.month, a.month)
        = row_number() OVER (PARTITION BY company_id, account_code, label, a.month ORDER BY b.month DESC)
)
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 6
