SELECT company_id, month, metric_name, prev_value, value AS curr_value, mom_pct AS pct_change, yoy_value, yoy_pct,
       rolling_3m_avg, rolling_pct, zscore, severity_score, detection_reason
FROM {{judged_kpis}}
WHERE detection_reason IS NOT NULL
