-- Per anomalous month and language: where its report comes from, and the model's report and narrative as JSON.
SELECT company_id, month, language, anomalies,
       CASE WHEN body IS NULL THEN 'count_only' WHEN document IS NULL THEN 'itemised' ELSE 'model' END AS source,
       document -> ('report_' || language) AS report,
       document -> ('narrative_' || language) AS story
FROM (SELECT company_id, month, count(*) AS anomalies, unnest(['tr', 'en']) AS language FROM {{detect_anomalies}} GROUP BY 1, 2)
LEFT JOIN (
    SELECT company_id, month, body,
           string_split(stripped, chr(10)) AS lines,
           CASE WHEN starts_with(stripped, '```') AND len(lines) > 2
                THEN regexp_replace(array_to_string(lines[2:-2], chr(10)), '^json', '') ELSE stripped END AS text,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS document
    FROM {{stripped_replies}}
    WHERE kind = 'executive' AND is_latest
) USING (company_id, month)
