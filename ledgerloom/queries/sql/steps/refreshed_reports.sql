-- The raw store after merging the deliveries. New reports have negative ids here.
SELECT r.report_id, company_id, period_start, period_end, r.payload, r.ingested_at, r.status
FROM raw_reports r JOIN {{bronze_refresh}} USING (company_id, period_start, period_end)
WHERE action = 'kept'
UNION ALL
SELECT -delivery_id, d.company_id, d.period_start, d.period_end, d.body, d.received_at, 'pending'
FROM {{read_deliveries}} d JOIN {{bronze_refresh}} USING (delivery_id)
