SELECT company_id, month, metric_name, value, is_total, detection_reason FROM {{judged_values(kpi_values=kpis_and_totals)}}
