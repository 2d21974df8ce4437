SELECT company_id, month, metric_name, (row_number() OVER kpi)::INT AS version,
       valid_from, lead(valid_from) OVER kpi AS valid_to, value, detection_reason,
       CASE WHEN old_value IS NULL THEN 'first' WHEN old_value != value THEN 'restated' ELSE 'rejudged' END AS change
FROM (
    SELECT *, lag(value) OVER loads AS old_value, lag(detection_reason) OVER loads AS old_reason
    FROM (
        SELECT s.company_id.id AS company_id, s.company_id.loaded_at AS valid_from, month, metric_name, value,
               detection_reason
        FROM {{judged_values(kpi_values=kpi_snapshots)}} s
    )
    WINDOW loads AS (PARTITION BY company_id, month, metric_name ORDER BY valid_from)
)
WHERE old_value IS DISTINCT FROM value OR old_reason IS DISTINCT FROM detection_reason
WINDOW kpi AS (PARTITION BY company_id, month, metric_name ORDER BY valid_from)
