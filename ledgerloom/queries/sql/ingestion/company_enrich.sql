SELECT company_id, coalesce(new_name, c.name) AS name, coalesce(new_model, c.business_model) AS business_model,
       coalesce(new_name, c.name) != c.name
           OR coalesce(new_model, c.business_model) IS DISTINCT FROM c.business_model AS changed
FROM companies c
LEFT JOIN (
    SELECT company_id,
           last(stated_name ORDER BY ingested_at, period_end, period_start) FILTER (stated_name != '') AS new_name,
           last(stated_model ORDER BY ingested_at, period_end, period_start) FILTER (stated_model != '') AS new_model
    FROM (
        SELECT *, document ->> '$.data.companyInfo.companyName' AS stated_name,
               document ->> '$.data.companyInfo.businessModelName' AS stated_model
        FROM {{read_reports}}
    )
    GROUP BY 1
) USING (company_id)
