SELECT company_id, period_start, period_end,
       CASE WHEN report_id IS NULL THEN 'added' WHEN winner IS NULL THEN 'kept' ELSE 'replaced' END AS action,
       winner.id AS delivery_id,
       if(winner IS NULL, status, 'pending') AS status,
       coalesce(winner.received_at, ingested_at) AS ingested_at,
       coalesce(winner.bytes, strlen(payload)) AS payload_bytes,
       if(action = 'replaced', (SELECT count(*) FROM ledger_lines WHERE source_report_id = report_id), 0) AS lines_dropped
FROM (
    SELECT *, coalesce(last_forced, if(report_id IS NULL, first_usable, NULL)) AS winner
    FROM raw_reports
    FULL JOIN (
        SELECT company_id, period_start, period_end,
               first(offer ORDER BY received_at, delivery_id) AS first_usable,
               last(offer ORDER BY received_at, delivery_id) FILTER (force_refresh) AS last_forced
        FROM (SELECT *, {id: delivery_id, received_at: received_at, bytes: strlen(body)} AS offer FROM {{read_deliveries}})
        WHERE reject_reason IS NULL
        GROUP BY ALL
    ) USING (company_id, period_start, period_end)
)
