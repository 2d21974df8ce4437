-- Each model reply once, with white space taken off both ends, and whether it is the latest about its subject.
SELECT *,
       regexp_replace(body, '^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$', '', 'g') AS stripped,
       1 = row_number() OVER (
           PARTITION BY kind, company_id, month, if(kind = 'executive', NULL, metric_name)
           ORDER BY received_at DESC, reply_id DESC
       ) AS is_latest
FROM (SELECT DISTINCT * FROM model_replies)
