-- Each anomaly's contributors as a list for display.
SELECT company_id, month, metric_name,
       list({label: label, amount: amount, amount_formatted: formatted,
             share_pct: round_even(round(share_of_total * 1000, 9), 0) / 10} ORDER BY contributor_rank) AS contributors
FROM {{anomaly_contributors}} JOIN {{amount_texts}} ON figure = amount
GROUP BY ALL
