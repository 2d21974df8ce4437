SELECT company_id, month, metric_name, label, contributor_rank, amount, share_of_total, line_count
FROM {{contributor_candidates}}
WHERE kept
