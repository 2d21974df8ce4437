-- All of a company's KPIs after each of its loads. Company and load together stand in for the company.
WITH known_lines AS (
    SELECT l.*, coalesce(r.ingested_at::TIMESTAMPTZ, TIMESTAMPTZ '2025-04-30 00:00:00+00') AS known_from
    FROM {{tagged_lines}} l LEFT JOIN raw_reports r ON r.report_id = l.source_report_id
)
SELECT {id: loads.company_id, loaded_at: loaded_at} AS company_id, month, metric_name,
       sum(amount)::DECIMAL(18, 2) AS value
FROM (SELECT DISTINCT company_id, known_from AS loaded_at FROM known_lines) loads
JOIN known_lines ON known_lines.company_id = loads.company_id AND known_from <= loaded_at
GROUP BY loads.company_id, loaded_at, month, metric_name
