SELECT *, (sum(amount) OVER (PARTITION BY company_id, node, year(month) ORDER BY month))::DECIMAL(18, 2) AS year_to_date
FROM (
    SELECT company_id, month, array_to_string(segments[1:depth], '.') AS node, depth::INT AS depth,
           count(*) AS line_count, sum(amount)::DECIMAL(18, 2) AS amount
    FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM (SELECT *, string_split(account_code, '.') AS segments FROM ledger_lines))
    GROUP BY 1, 2, 3, 4
)
