SELECT company_id, month, name AS company_name,
       (row_number() OVER (PARTITION BY company_id ORDER BY month DESC))::INT AS month_rank
FROM (SELECT DISTINCT company_id, month FROM {{kpi_sums}}) JOIN companies USING (company_id)
