SELECT anomaly_id, r.status IS NOT NULL AS found, r.status AS old_status,
       if(r.status IS NULL, NULL, coalesce(decided, r.status)) AS status,
       coalesce(valid, 0) AS valid_updates, coalesce(everything - valid, 0) AS invalid_updates
FROM anomaly_register r
FULL JOIN (
    SELECT anomaly_id, count(*) AS everything, count(*) FILTER (is_valid) AS valid,
           last(status ORDER BY changed_at, update_id) FILTER (is_valid) AS decided
    FROM (SELECT DISTINCT *, status IN ('open', 'muted', 'confirmed') AS is_valid FROM status_updates)
    GROUP BY 1
) USING (anomaly_id)
