WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS is_stutter,
        word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order
            || ' ' || lead(word, 3) OVER in_order || ' ' || lead(word, 4) OVER in_order AS passage
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE passage IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
stutters AS (SELECT doc_id, count(*) AS n FROM windows WHERE is_stutter GROUP BY doc_id)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND 4 * len(regexp_extract_all(body, '\p{Lu}')) <= length(body)
        AND 2 * len(regexp_extract_all(body, '[0-9]')) <= length(body)
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * coalesce(stutters.n, 0) <= 3 * n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN stutters USING (doc_id)
