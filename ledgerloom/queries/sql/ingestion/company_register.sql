SELECT company_id, name, business_model, created_at, false AS is_new FROM companies
UNION ALL
SELECT DISTINCT company_id, 'Unknown', NULL, TIMESTAMPTZ '2025-04-30 00:00:00+00', true
FROM report_deliveries
WHERE company_id NOT IN (SELECT company_id FROM companies) AND company_id IS NOT NULL
