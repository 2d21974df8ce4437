-- The unigram baseline. 3988292384 is the reversed polynomial of CRC-32.
WITH texts AS (
    SELECT doc_id,
        xor(4294967295, list_reduce(
            [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
            lambda crc, byte: list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), xor(crc, byte)),
            4294967295
        )) % 7 = 2 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
