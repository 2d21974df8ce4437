-- The lines behind the registered anomalies; a name outside the catalogue is an account name.
SELECT *
FROM (
    SELECT company_id, month, metric_name, label, amount FROM {{tagged_lines}}
    UNION ALL
    SELECT company_id, month, account_name, coalesce(nullif(customer_name, ''), nullif(description, ''), 'Unknown'), amount
    FROM ledger_lines
    WHERE account_name NOT IN (SELECT metric_name FROM metric_catalog)
) SEMI JOIN anomaly_register USING (company_id, month, metric_name)
