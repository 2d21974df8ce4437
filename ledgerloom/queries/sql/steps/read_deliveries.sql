-- Each delivery once, with its parsed body if that is a JSON object, and why it is unusable if it is.
SELECT *,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
       coalesce(json_array_length(document, '$.data.reportData'), 0)::BIGINT AS item_count,
       CASE WHEN company_id IS NULL OR period_start IS NULL OR period_end IS NULL THEN 'missing_key'
            WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN document IS NULL THEN 'bad_json' END AS reject_reason
FROM (SELECT DISTINCT * FROM report_deliveries)
