SELECT company_id, month, metric_name, queue_rank,
       CASE WHEN coalesce(reply.outcome, 'error') = 'error' THEN 'failed'
            WHEN tr_explanation || en_explanation = '' THEN 'empty' ELSE 'stored' END AS outcome,
       nullif(tr_explanation, '') AS highlight_tr, nullif(en_explanation, '') AS highlight_en
FROM (
    SELECT *, (row_number() OVER (PARTITION BY company_id ORDER BY round(severity_score, 6) DESC, month, metric_name))::INT
              AS queue_rank
    FROM {{unexplained_anomalies}}
)
LEFT JOIN (
    SELECT * FROM {{stripped_replies}} JOIN {{model_response_parse_facts}} USING (reply_id) WHERE is_latest
) reply USING (company_id, month, metric_name)
WHERE queue_rank <= 200
