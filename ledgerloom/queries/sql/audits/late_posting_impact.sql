SELECT company_id, month, metric_name,
       CASE WHEN b.detection_reason IS NULL THEN 'appeared' WHEN a.detection_reason IS NULL THEN 'vanished'
            ELSE 'changed' END AS change,
       b.value AS value_before, a.value AS value_after,
       b.detection_reason AS reason_before, a.detection_reason AS reason_after
FROM {{judged_kpis}} a
LEFT JOIN {{judged_kpis(ledger_lines=ledger_without_late_lines)}} b USING (company_id, month, metric_name)
WHERE a.detection_reason IS DISTINCT FROM b.detection_reason OR (a.detection_reason IS NOT NULL AND a.value != b.value)
