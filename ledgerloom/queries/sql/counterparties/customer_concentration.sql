SELECT company_id, year, count(*) AS customers, sales::DECIMAL(18, 2) AS sales_total, arg_min(label, nth) AS top_label,
       max(amount) / sales AS top1_share, sum(amount) FILTER (nth <= 5) / sales AS top5_share,
       min(nth) FILTER (5 * running >= 4 * sales) AS customers_for_80, sum(pow(amount / sales, 2)) AS hhi
FROM (
    SELECT *, row_number() OVER largest_first AS nth, sum(amount) OVER largest_first AS running,
           sum(amount) OVER (PARTITION BY company_id, year) AS sales
    FROM (
        SELECT company_id, year(month)::INT AS year, label, sum(amount) AS amount
        FROM {{tagged_lines}} WHERE metric_name = 'net_sales' GROUP BY 1, 2, 3
    )
    WHERE amount > 0
    WINDOW largest_first AS (PARTITION BY company_id, year ORDER BY amount DESC, label)
)
GROUP BY company_id, year, sales
