-- The ledger without the lines of the reports that forced deliveries replace.
SELECT * FROM ledger_lines
WHERE source_report_id NOT IN (
    SELECT report_id FROM raw_reports JOIN {{bronze_refresh}} USING (company_id, period_start, period_end)
    WHERE action = 'replaced'
)
