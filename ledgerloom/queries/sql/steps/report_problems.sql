-- Every problem of every raw report.
SELECT report_id, -1 AS item_pos, 'bad_payload' AS problem, company_id FROM {{read_reports}} WHERE bad_payload
UNION ALL SELECT report_id, item_pos, 'bad_item', company_id FROM {{typed_items}} WHERE bad_item
UNION ALL SELECT report_id, item_pos, 'bad_date', company_id FROM {{typed_items}} WHERE tx_date IS NULL
UNION ALL SELECT report_id, item_pos, 'bad_amount', company_id FROM {{typed_items}} WHERE amount IS NULL
