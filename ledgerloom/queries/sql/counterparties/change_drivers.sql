SELECT company_id, month, metric_name, label,
       (row_number() OVER (PARTITION BY company_id, month, metric_name ORDER BY abs(curr_amount - prev_amount) DESC, label))::INT
           AS driver_rank,
       prev_amount, curr_amount, (curr_amount - prev_amount)::DECIMAL(18, 2) AS delta,
       (curr_amount - prev_amount) / nullif(change, 0) AS share_of_change
FROM (
    SELECT company_id, k.month, metric_name, label, k.value - k.prev_value AS change,
           sum(if(l.month = k.month, 0, amount))::DECIMAL(18, 2) AS prev_amount,
           sum(if(l.month = k.month, amount, 0))::DECIMAL(18, 2) AS curr_amount
    FROM {{judged_kpis}} k JOIN {{tagged_lines}} l USING (company_id, metric_name)
    WHERE detection_reason IS NOT NULL AND l.month IN (k.month, k.prev_month)
    GROUP BY 1, 2, 3, 4, 5
)
WHERE curr_amount != prev_amount
QUALIFY driver_rank <= 5
