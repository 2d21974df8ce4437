SELECT anomaly_id, company_id, month, metric_name, status, tr.text AS highlight_tr, en.text AS highlight_en,
       {tr: coalesce(tr.text, ''), en: coalesce(en.text, '')} AS highlights
FROM anomaly_register
LEFT JOIN (FROM anomaly_highlights WHERE language = 'tr') tr USING (company_id, month, metric_name)
LEFT JOIN (FROM anomaly_highlights WHERE language = 'en') en USING (company_id, month, metric_name)
