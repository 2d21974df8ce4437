-- Each raw report with its parsed payload if that is a JSON object, and whether the payload has the wrong shape.
SELECT *,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document,
       document IS NULL
           OR coalesce(json_type(document, '$.data') NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(json_type(document, '$.data.reportData') NOT IN ('ARRAY', 'NULL'), false) AS bad_payload
FROM raw_reports
