-- Each view request with its month, its company and whether it is accepted.
SELECT r.*, c.name AS company_name, c.business_model,
       CASE WHEN regexp_full_match(month_text, '\d{4}-\d\d') THEN try_cast(month_text || '-01' AS DATE)
            WHEN regexp_full_match(month_text, '\d{4}-\d\d-\d\d')
                THEN date_trunc('month', try_cast(month_text AS DATE))::DATE END AS month,
       CASE WHEN month IS NULL THEN 'bad_month' WHEN c.name IS NULL THEN 'unknown_company' ELSE 'ok' END AS outcome
FROM view_requests r LEFT JOIN companies c USING (company_id)
