-- Every item with its date and amount, which are null where they are bad.
SELECT *,
       json_type(item) IS DISTINCT FROM 'OBJECT' AS bad_item,
       split_part(item ->> 'receiptDate', 'T', 1) AS day_text,
       CASE WHEN coalesce(item ->> 'receiptDate', '') = '' THEN DATE '2025-04-30'
            WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN try_cast(day_text AS DATE) END AS tx_date,
       CASE WHEN coalesce(item ->> 'amount', '') = '' THEN 0
            WHEN regexp_full_match(item ->> 'amount', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(round(try_cast(item ->> 'amount' AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END AS amount
FROM {{report_items}}
