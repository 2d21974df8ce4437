SELECT company_id, month, metric_name, line_id, tx_date, account_code, account_name, coa_code, coa_name, description,
       customer_name, amount
FROM {{anomalous_lines}}
