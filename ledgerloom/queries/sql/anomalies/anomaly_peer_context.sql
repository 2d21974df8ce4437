WITH kpis AS (
    SELECT *, split_part(detection_reason, '_', 1) AS signal,
           MAP {'yoy': sign(yoy_pct), 'rolling': sign(rolling_pct), 'zscore': sign(zscore)} AS signs
    FROM {{judged_kpis}} LEFT JOIN companies USING (company_id)
)
SELECT own.company_id, own.month, own.metric_name, own.business_model, own.signal,
       own.signs[own.signal] > 0 AS is_rise,
       count(peer.company_id) AS peers,
       count(*) FILTER (peer.signs[own.signal] = own.signs[own.signal]) AS peers_alike,
       count(peer.detection_reason) FILTER (peer.signs[own.signal] = own.signs[own.signal]) AS peers_flagged
FROM kpis own
LEFT JOIN kpis peer ON peer.business_model = own.business_model AND peer.month = own.month
    AND peer.metric_name = own.metric_name AND peer.company_id != own.company_id
WHERE own.detection_reason IS NOT NULL
GROUP BY ALL
