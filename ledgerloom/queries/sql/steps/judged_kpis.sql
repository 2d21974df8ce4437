-- Every KPI with its signals and reason.
SELECT * FROM {{judged_values(kpi_values=kpi_sums)}}
