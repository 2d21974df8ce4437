SELECT company_id, count(*) AS requests, name AS company_name, business_model, name IS NOT NULL AS is_registered
FROM view_requests LEFT JOIN companies USING (company_id)
GROUP BY company_id, name, business_model
