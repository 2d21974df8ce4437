-- Without the columns whose wording is free.
SELECT company_id, month, form, language, count(*) AS anomalies,
       coalesce(list(
           if(language = 'tr',
              {metric: metric_name_tr, change: change_text || ' ' || direction, root_cause: nullif(root_cause_tr, '')},
              {metric: metric_name, change: change_text, root_cause: nullif(root_cause_en, '')})
           ORDER BY severity_rank
       ) FILTER (form = 'itemised'), []) AS entries
FROM {{executive_digest}}, (VALUES ('itemised'), ('count_only')) forms(form), (VALUES ('tr'), ('en')) languages(language)
GROUP BY 1, 2, 3, 4
