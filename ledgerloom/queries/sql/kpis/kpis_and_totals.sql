SELECT * FROM {{values_and_totals(flagged_values=monthly_kpis)}}
