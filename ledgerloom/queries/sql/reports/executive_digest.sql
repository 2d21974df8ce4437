SELECT company_id, month, metric_name, severity_rank, metric_name_tr, prev_formatted, curr_formatted,
       coalesce('%' || pct_change::DECIMAL(38, 1), 'N/A') AS change_text,
       if(pct_change > 0, 'artış', 'azalış') AS direction, detection.reason AS detection_reason,
       highlights.tr AS root_cause_tr, highlights.en AS root_cause_en,
       [leader.label || ': ' || leader.amount_formatted FOR leader IN contributors[1:3]] AS top_contributors
FROM {{anomaly_details}}
