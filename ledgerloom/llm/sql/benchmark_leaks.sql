WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
ahead AS (
    SELECT is_item, id, total, place,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT is_item, id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
windows AS (
    SELECT is_item, id, place, n, array_to_string(words[:n], ' ') AS passage
    FROM ahead, lengths
    WHERE len(words) >= n AND (NOT is_item OR n = least(total, 10))
),
hits AS (
    SELECT doc.id, count(DISTINCT doc.place + step) AS n_hit, list_sort(list(DISTINCT item.id::VARCHAR)) AS items
    FROM windows AS doc JOIN windows AS item USING (passage), range(10) AS steps(step)
    WHERE item.is_item AND NOT doc.is_item AND step < doc.n
    GROUP BY doc.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
