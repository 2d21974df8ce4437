SELECT company_id, month, metric_name, language, coalesce(new_text, h.text) AS text,
       CASE WHEN h.text IS NULL THEN 'inserted' WHEN new_text IS NULL THEN 'kept' ELSE 'updated' END AS action,
       coalesce(h.created_at, first_at) AS created_at
FROM anomaly_highlights h
FULL JOIN (
    SELECT company_id, month, metric_name, language, last(text ORDER BY received_at, reply_id) AS new_text,
           min(received_at) AS first_at
    FROM (
        SELECT *, unnest(['tr', 'en']) AS language, unnest([tr_explanation, en_explanation]) AS text
        FROM {{stripped_replies}} JOIN {{model_response_parse_facts}} USING (reply_id)
        SEMI JOIN anomaly_register USING (company_id, month, metric_name)
    )
    WHERE text != ''
    GROUP BY ALL
) USING (company_id, month, metric_name, language)
