-- Without amount_text, since a number may be spelled in any way.
SELECT report_id, item_pos, company_id,
       item ->> 'accountCode' AS account_code, item ->> 'accountName' AS account_name,
       item ->> 'code' AS coa_code, item ->> 'name' AS coa_name, item ->> 'description' AS description,
       item ->> 'customerName' AS customer_name, item ->> 'receiptDate' AS receipt_date
FROM {{report_items}}
