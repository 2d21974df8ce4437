SELECT delivery_id, company_id, period_start, period_end,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN is_stored THEN 'already_stored'
            WHEN 1 = row_number() OVER (
                PARTITION BY company_id, period_start, period_end, reject_reason ORDER BY received_at, delivery_id
            ) THEN 'stored'
            ELSE 'duplicate' END AS outcome,
       reject_reason
FROM {{read_deliveries}}
LEFT JOIN (SELECT DISTINCT company_id, period_start, period_end, true AS is_stored FROM raw_reports)
    USING (company_id, period_start, period_end)
