-- Without the error, whose wording is free.
SELECT reply_id,
       CASE WHEN shape = 'OBJECT' THEN 'json' WHEN text IS NOT NULL AND shape IS NULL THEN 'text' ELSE 'error' END AS outcome,
       CASE outcome WHEN 'text' THEN text
            WHEN 'json' THEN if(json_type(text, '$.tr_explanation') = 'VARCHAR', text ->> 'tr_explanation', '')
       END AS tr_explanation,
       CASE outcome WHEN 'text' THEN ''
            WHEN 'json' THEN if(json_type(text, '$.en_explanation') = 'VARCHAR', text ->> 'en_explanation', '')
       END AS en_explanation
FROM (
    SELECT reply_id,
           if(starts_with(stripped, '```'), regexp_replace(split_part(stripped, '```', 2), '^json', ''), stripped) AS text,
           CASE WHEN json_valid(text) THEN json_type(text) END AS shape
    FROM {{stripped_replies}} WHERE kind = 'highlight'
)
