SELECT company_id, month, metric_name, earlier.value AS old_value, later.value,
       earlier.detection_reason AS old_reason, later.detection_reason,
       coalesce(earlier.contributors, []) != coalesce(later.contributors, []) AS contributors_changed
FROM {{result_states}} earlier
FULL JOIN {{result_states(ledger_lines=restated_ledger)}} later USING (company_id, month, metric_name)
WHERE earlier.value IS DISTINCT FROM later.value
   OR earlier.detection_reason IS DISTINCT FROM later.detection_reason
   OR contributors_changed
