WITH deliveries AS (
    SELECT *, company_id IS NULL OR period_start IS NULL OR period_end IS NULL AS keyless,
           row_number() OVER (PARTITION BY company_id, period_start, period_end) AS nth
    FROM report_deliveries
),
lines AS (SELECT l.*, r.company_id AS owner FROM ledger_lines l LEFT JOIN raw_reports r ON report_id = source_report_id),
known AS (SELECT company_id FROM companies)
SELECT 'delivery_null_key' AS rule, count(*) AS rows_checked, count(*) FILTER (keyless) AS violations FROM deliveries
UNION ALL SELECT 'delivery_duplicate_key', count(*), count(*) FILTER (NOT keyless AND nth > 1) FROM deliveries
UNION ALL SELECT 'delivery_unknown_company', count(*), count(company_id) FILTER (company_id NOT IN (FROM known)) FROM deliveries
UNION ALL SELECT 'report_unknown_company', count(*), count(*) FILTER (company_id NOT IN (FROM known)) FROM raw_reports
UNION ALL SELECT 'line_unknown_company', count(*), count(*) FILTER (company_id NOT IN (FROM known)) FROM lines
UNION ALL SELECT 'line_unknown_report', count(*), count(*) FILTER (owner IS NULL) FROM lines
UNION ALL SELECT 'line_wrong_company', count(*), count(*) FILTER (owner != company_id) FROM lines
UNION ALL SELECT 'line_wrong_month', count(*), count(*) FILTER (month != date_trunc('month', tx_date)) FROM lines
UNION ALL SELECT 'anomaly_unknown_company', count(*), count(*) FILTER (company_id NOT IN (FROM known)) FROM anomaly_register
UNION ALL SELECT 'highlight_unknown_anomaly', (SELECT count(*) FROM anomaly_highlights), count(*)
          FROM anomaly_highlights ANTI JOIN anomaly_register USING (company_id, month, metric_name)
UNION ALL SELECT 'update_unknown_anomaly', count(*),
                 count(*) FILTER (anomaly_id NOT IN (SELECT anomaly_id FROM anomaly_register)) FROM status_updates
UNION ALL SELECT 'update_bad_status', count(*),
                 count(*) FILTER (coalesce(status, '') NOT IN ('open', 'muted', 'confirmed')) FROM status_updates
