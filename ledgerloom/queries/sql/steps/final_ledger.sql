-- The ledger at the end of a full run.
SELECT * FROM {{drained_ledger(raw_reports=refreshed_reports, ledger_lines=refreshed_ledger)}}
