SELECT company_id, month, metric_name, whole.value AS curr_value,
       whole.line_count - clean.line_count AS surplus_lines,
       (whole.value - clean.value)::DECIMAL(18, 2) AS surplus_amount,
       clean.value AS clean_value, clean.detection_reason AS clean_reason
FROM {{judged_kpis}} whole
JOIN {{judged_kpis(ledger_lines=ledger_without_copies)}} clean USING (company_id, month, metric_name)
WHERE whole.detection_reason IS NOT NULL AND whole.line_count > clean.line_count
