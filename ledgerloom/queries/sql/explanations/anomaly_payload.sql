SELECT company_id, month, metric_name,
       {name: coalesce(name, 'Unknown'), business_model: business_model} AS company,
       {metric_name_tr: metric_name_tr, month_label_tr: month_name || ' ' || year(month),
        prev_value: nullif(prev_value, 0), curr_value: curr_value,
        pct_change: round_even(round(nullif(pct_change, 0) * 10, 8), 0) / 10} AS anomaly,
       coalesce(contributors, []) AS contributors, evidence_sample
FROM {{detect_anomalies}}
JOIN metric_catalog USING (metric_name)
JOIN {{turkish_months}} ON month_of_year = month(month)
LEFT JOIN companies USING (company_id)
LEFT JOIN {{contributor_lists}} USING (company_id, month, metric_name)
JOIN (
    SELECT company_id, month, metric_name,
           list({date: tx_date, description: description, customer: customer_name, amount: amount} ORDER BY evidence_rank)
               AS evidence_sample
    FROM {{evidence_transactions}} WHERE evidence_rank <= 5 GROUP BY ALL
) USING (company_id, month, metric_name)
