SELECT yoy_threshold, rolling_threshold, z_threshold, metric_name, count(*) AS kpi_rows,
       count(*) FILTER (y OR r OR z) AS anomalies,
       count(*) FILTER (y AND r) AS by_both,
       count(*) FILTER (y AND NOT r) AS by_yoy,
       count(*) FILTER (r AND NOT y) AS by_rolling,
       count(*) FILTER (z AND NOT y AND NOT r) AS by_zscore,
       count(DISTINCT company_id) FILTER (y OR r OR z) AS companies_flagged
FROM (
    SELECT *, coalesce(yoy_excess >= yoy_threshold * abs(yoy_value), false) AS y,
           coalesce(rolling_excess >= rolling_threshold * abs(sum3), false) AS r,
           coalesce(round(abs(zscore), 9) >= z_threshold, false) AS z
    FROM {{judged_kpis}}, (VALUES (20), (30), (50)) a(yoy_threshold), (VALUES (15), (25), (40)) b(rolling_threshold),
         (VALUES (2), (3)) c(z_threshold)
)
GROUP BY 1, 2, 3, 4
