-- The twenty largest labels per KPI of the input labelled_lines, and whether the 80% rule keeps each.
SELECT company_id, month, metric_name, label, amount, line_count, contributor_rank,
       abs(amount) / nullif(sum(abs(amount)) OVER kpi, 0) AS share_of_total,
       sum(abs(amount)) OVER running / nullif(sum(abs(amount)) OVER kpi, 0) AS cumulative_share,
       contributor_rank <= 10
           AND 5 * (sum(abs(amount)) OVER running - abs(amount)) < 4 * sum(abs(amount)) OVER kpi AS kept
FROM (
    SELECT *, (row_number() OVER (PARTITION BY company_id, month, metric_name ORDER BY abs(amount) DESC, label))::INT
              AS contributor_rank
    FROM (
        SELECT company_id, month, metric_name, label, sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS line_count
        FROM labelled_lines
        GROUP BY ALL
    )
)
WHERE contributor_rank <= 20
WINDOW kpi AS (PARTITION BY company_id, month, metric_name), running AS (kpi ORDER BY contributor_rank)
