-- Without raw_value, whose form is free.
SELECT * FROM {{report_problems}}
WHERE report_id IN (SELECT report_id FROM raw_reports WHERE status IN ('pending', 'error'))
