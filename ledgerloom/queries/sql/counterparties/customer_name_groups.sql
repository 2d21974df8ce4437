WITH RECURSIVE names AS (
    SELECT company_id, customer_name, count(*) AS uses, sum(amount) AS amount,
           lower(regexp_replace(translate(customer_name, 'çğıİöşüÇĞÖŞÜ', 'cgiiosucgosu'), '[^A-Za-z0-9]', '', 'g')) AS form
    FROM ledger_lines WHERE customer_name != '' GROUP BY 1, 2
),
links AS MATERIALIZED (
    SELECT company_id, a.customer_name AS here, b.customer_name AS there
    FROM names a JOIN names b USING (company_id)
    WHERE CASE WHEN a.form = b.form THEN a.form != ''
               WHEN least(length(a.form), length(b.form)) >= 8 AND abs(length(a.form) - length(b.form)) <= 1
                   THEN levenshtein(a.form, b.form) = 1 END
),
reachable AS (
    SELECT company_id, customer_name AS origin, customer_name AS here FROM names
    UNION
    SELECT company_id, origin, there FROM reachable JOIN links USING (company_id, here)
)
SELECT r.company_id, origin AS customer_name, first(here ORDER BY uses DESC, here) AS group_name, count(*) AS group_size,
       (sum(amount) FILTER (here = origin))::DECIMAL(18, 2) AS name_amount, sum(amount)::DECIMAL(18, 2) AS group_amount
FROM reachable r JOIN names n ON n.company_id = r.company_id AND n.customer_name = here
GROUP BY 1, 2
