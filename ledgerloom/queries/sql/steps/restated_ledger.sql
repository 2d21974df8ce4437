-- The ledger with the lines of restated reports exchanged, and nothing else loaded.
SELECT * FROM {{drained_ledger(raw_reports=restated_reports, ledger_lines=refreshed_ledger)}}
