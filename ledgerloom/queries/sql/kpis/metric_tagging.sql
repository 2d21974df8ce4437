SELECT line_id, metric_name, company_id, month, amount, is_revenue FROM {{tagged_lines}}
