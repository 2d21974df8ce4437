SELECT company_id, month, metric_name, severity_rank, status, metric_name_tr,
       nullif(a.prev_value, 0) AS prev_value, nullif(a.curr_value, 0) AS curr_value,
       if(a.prev_value != 0, pt.formatted, '-') AS prev_formatted,
       if(a.curr_value != 0, ct.formatted, '-') AS curr_formatted,
       round_even(round(nullif(a.pct_change, 0) * 10, 8), 0) / 10 AS pct_change,
       round_even(round(nullif(a.severity_score, 0) * 10, 8), 0) / 10 AS severity_score,
       {reason: a.detection_reason, yoy_value: yoy_value,
        yoy_pct: round_even(round(nullif(yoy_pct, 0) * 10, 8), 0) / 10, rolling_3m_avg: rolling_3m_avg,
        rolling_pct: round_even(round(nullif(rolling_pct, 0) * 10, 8), 0) / 10,
        zscore: round_even(round(nullif(zscore, 0) * 100, 8), 0) / 100} AS detection,
       coalesce(contributors, []) AS contributors,
       {tr: coalesce(tr.text, ''), en: coalesce(en.text, '')} AS highlights,
       evidence_sample
FROM {{detect_anomalies}} a
JOIN {{anomalies_for_month}} USING (company_id, month, metric_name)
JOIN metric_catalog USING (metric_name)
JOIN {{amount_texts}} pt ON pt.figure = a.prev_value
JOIN {{amount_texts}} ct ON ct.figure = a.curr_value
LEFT JOIN {{contributor_lists}} USING (company_id, month, metric_name)
LEFT JOIN (FROM anomaly_highlights WHERE language = 'tr') tr USING (company_id, month, metric_name)
LEFT JOIN (FROM anomaly_highlights WHERE language = 'en') en USING (company_id, month, metric_name)
JOIN (
    SELECT company_id, month, metric_name,
           list({date: tx_date, account_code: account_code, account_name: account_name, coa_code: coa_code,
                 coa_name: coa_name, description: description, customer_name: customer_name, amount: amount,
                 amount_formatted: formatted} ORDER BY evidence_rank) AS evidence_sample
    FROM {{evidence_transactions}} JOIN {{amount_texts}} ON figure = amount
    GROUP BY ALL
) USING (company_id, month, metric_name)
