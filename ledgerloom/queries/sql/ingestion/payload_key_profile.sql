SELECT item_key, count(*) AS item_count,
       count(*) FILTER (coalesce(item ->> ('/' || item_key), '') = '') AS blank_count,
       count(DISTINCT delivery_id) AS deliveries, min(received_at) AS first_seen,
       item_key IN ('accountCode', 'accountName', 'code', 'name', 'description', 'customerName', 'receiptDate', 'amount')
           AS is_known
FROM (
    SELECT *, unnest(list_distinct(json_keys(item))) AS item_key
    FROM (
        SELECT delivery_id, received_at, unnest(json_extract(document, '$.data.reportData[*]')) AS item
        FROM {{read_deliveries}}
    )
)
GROUP BY item_key
