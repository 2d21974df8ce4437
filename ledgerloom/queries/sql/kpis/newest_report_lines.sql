SELECT l.*
FROM ledger_lines l JOIN raw_reports r ON report_id = source_report_id AND r.company_id = l.company_id
QUALIFY rank() OVER (PARTITION BY l.company_id ORDER BY ingested_at DESC, report_id DESC) = 1
