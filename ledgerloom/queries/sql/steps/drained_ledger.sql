-- The ledger with the lines of the pending reports added.
SELECT * FROM ledger_lines UNION ALL BY NAME SELECT * FROM {{normalize_transactions}}
