-- The forced deliveries that replace a stored report, as pending reports.
SELECT r.* FROM {{refreshed_reports}} r JOIN {{bronze_refresh}} USING (company_id, period_start, period_end)
WHERE action = 'replaced'
