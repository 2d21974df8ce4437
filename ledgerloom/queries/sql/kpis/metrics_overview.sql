SELECT company_id, month, metric_name, metric_name_tr,
       nullif(p.value, 0) AS prev_value, nullif(c.value, 0) AS curr_value,
       if(p.value != 0, pt.formatted, '-') AS prev_formatted, if(c.value != 0, ct.formatted, '-') AS curr_formatted,
       round_even(round(nullif(c.value - p.value, 0) / nullif(abs(p.value), 0) * 1000, 8), 0) / 10 AS pct_change,
       detection_reason IS NOT NULL AS is_anomalous
FROM {{judged_kpis}} c
FULL JOIN (SELECT company_id, (month + INTERVAL 1 MONTH)::DATE AS month, metric_name, value FROM {{kpi_sums}}) p
    USING (company_id, month, metric_name)
JOIN metric_catalog USING (metric_name)
LEFT JOIN {{amount_texts}} pt ON pt.figure = p.value
LEFT JOIN {{amount_texts}} ct ON ct.figure = c.value
