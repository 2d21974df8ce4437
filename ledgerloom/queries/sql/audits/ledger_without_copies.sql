SELECT DISTINCT * EXCLUDE (line_id, source_report_id) FROM ledger_lines
