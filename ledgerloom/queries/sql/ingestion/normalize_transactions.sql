SELECT report_id AS source_report_id, item_pos, company_id, tx_date, date_trunc('month', tx_date)::DATE AS month,
       coalesce(item ->> 'accountCode', '') AS account_code, coalesce(item ->> 'accountName', '') AS account_name,
       coalesce(item ->> 'code', '') AS coa_code, coalesce(item ->> 'name', '') AS coa_name,
       coalesce(item ->> 'description', '') AS description, item ->> 'customerName' AS customer_name, amount
FROM {{typed_items}}
WHERE report_id IN (SELECT report_id FROM raw_reports WHERE status = 'pending')
  AND report_id NOT IN (SELECT source_report_id FROM ledger_lines)
  AND report_id NOT IN (SELECT report_id FROM {{report_problems}})
