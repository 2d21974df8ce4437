-- Every element of every report's item list, as JSON.
SELECT report_id, company_id, (generate_subscripts(items, 1) - 1)::INT AS item_pos, unnest(items) AS item
FROM (SELECT *, json_extract(document, '$.data.reportData[*]') AS items FROM {{read_reports}})
