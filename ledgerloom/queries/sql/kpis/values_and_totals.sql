-- The input flagged_values, which has is_revenue, with the two totals added.
SELECT company_id, month, metric_name, value, false AS is_total FROM flagged_values
UNION ALL
SELECT company_id, month, if(is_revenue, 'total_revenue', 'total_expenses'), sum(value)::DECIMAL(18, 2), true
FROM flagged_values
WHERE NOT (is_revenue AND metric_name = 'returns')
GROUP BY company_id, month, is_revenue
