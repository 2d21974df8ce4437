-- Without the Markdown, whose wording is free.
SELECT company_id, month, language,
       'report_' || slug || '_' || strftime(month, '%Y-%m') || '_' || language || '.md' AS file_name, source
FROM {{executive_documents}}
JOIN {{company_slugs}} USING (company_id)
SEMI JOIN (FROM {{resolved_requests}} WHERE outcome = 'ok' AND NOT no_highlights) USING (company_id, month)
