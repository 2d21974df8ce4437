-- Without the Markdown, whose wording is free.
SELECT company_id, month, language, r.source,
       CASE WHEN r.source = 'count_only' THEN ['title', 'overview', 'footer']
            WHEN r.source = 'itemised' THEN ['title', 'overview', 'anomalies', 'actions', 'narrative', 'footer']
            WHEN coalesce(len(json_keys(report)), 0) = 0 THEN ['notice']
            ELSE ['title', 'overview'] || if(len(r.entries) > 0, ['anomalies'], []) || if(len(actions) > 0, ['actions'], [])
                 || if(narrative != '', ['narrative'], []) || ['footer'] END AS sections,
       ['### ' || nth || '. ' || coalesce(metric, 'Unknown')
        FOR metric, nth IN coalesce([e.metric FOR e IN r.entries], [e.metric FOR e IN f.entries], [])] AS entry_headings
FROM {{executive_report}} r
JOIN {{executive_documents}} USING (company_id, month, language, source)
LEFT JOIN (SELECT *, form AS source FROM {{fallback_report_facts}}) f USING (company_id, month, language, source)
