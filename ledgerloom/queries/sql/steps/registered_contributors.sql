-- The contributors of the registered anomalies.
SELECT anomaly_id, label, contributor_rank, amount, share_of_total
FROM {{ranked_labels(labelled_lines=registered_lines)}} JOIN anomaly_register USING (company_id, month, metric_name)
WHERE kept
