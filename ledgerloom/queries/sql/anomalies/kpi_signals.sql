SELECT company_id, month, metric_name, value, prev_value, yoy_value, rolling_3m_avg, rolling_6m_avg, rolling_6m_stddev,
       mom_pct, yoy_pct, rolling_pct, zscore, severity_score
FROM {{judged_kpis}}
