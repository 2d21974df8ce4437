SELECT l.* FROM ledger_lines l ANTI JOIN raw_reports ON report_id = source_report_id AND tx_date < period_start
