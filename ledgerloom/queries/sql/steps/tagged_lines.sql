-- Each ledger line once per metric that it counts in, with its counterparty label.
SELECT l.*, m.metric_name, m.is_revenue,
       coalesce(nullif(l.customer_name, ''), nullif(l.description, ''), 'Unknown') AS label
FROM ledger_lines l
JOIN (
    SELECT DISTINCT account_code, account_name, coa_name, metric_name, is_revenue
    FROM (
        SELECT *, CASE rule.field WHEN 'account_code' THEN account_code WHEN 'account_name' THEN account_name
                                  WHEN 'coa_name' THEN coa_name END AS tested
        FROM (SELECT DISTINCT account_code, account_name, coa_name FROM ledger_lines),
             (SELECT metric_name, is_revenue, unnest(rules) AS rule FROM metric_catalog)
    )
    WHERE CASE rule.test
        WHEN 'equals' THEN tested = rule.pattern
        WHEN 'prefix' THEN starts_with(tested, rule.pattern)
        WHEN 'contains' THEN contains(translate(tested, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      translate(rule.pattern, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    END
) m ON m.account_code = l.account_code AND m.account_name = l.account_name AND m.coa_name IS NOT DISTINCT FROM l.coa_name
