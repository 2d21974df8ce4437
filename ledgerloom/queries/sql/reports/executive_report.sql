SELECT company_id, month, language, anomalies, source,
       if(json_type(report, '$.title') = 'VARCHAR', report ->> 'title', NULL) AS title,
       if(json_type(report, '$.overview') = 'VARCHAR', report ->> 'overview', NULL) AS overview,
       if(json_type(report, '$.anomalies') = 'ARRAY', [
           if(json_type(entry) = 'OBJECT', {
               metric: if(json_type(entry, '$.metric') = 'VARCHAR', entry ->> 'metric', NULL),
               change: if(json_type(entry, '$.change') = 'VARCHAR', entry ->> 'change', NULL),
               why_anomaly: if(json_type(entry, '$.why_anomaly') = 'VARCHAR', entry ->> 'why_anomaly', NULL),
               root_cause: if(json_type(entry, '$.root_cause') = 'VARCHAR', entry ->> 'root_cause', NULL)
           }, NULL) FOR entry IN json_extract(report, '$.anomalies[*]')
       ], NULL) AS entries,
       if(json_type(report, '$.action_recommendations') = 'ARRAY', [
           if(json_type(step) = 'VARCHAR', step ->> '$', NULL)
           FOR step IN json_extract(report, '$.action_recommendations[*]')
       ], NULL) AS actions,
       if(json_type(story) = 'VARCHAR', story ->> '$', NULL) AS narrative
FROM {{executive_documents}}
