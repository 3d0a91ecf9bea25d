SELECT table_name, count(*) AS mart_rows, count(*) FILTER (gross_sales_amount = 0) AS zero_gross_rows,
    count(*) FILTER (
        (average_order_value IS NULL) <> (order_count = 0)
        OR (discount_rate IS NULL) <> (gross_sales_amount = 0)
        OR abs(average_order_value * order_count - net_sales_amount) > 1e-9 * net_sales_amount
        OR abs(discount_rate * gross_sales_amount - discount_amount) > 1e-9 * discount_amount
    ) AS invalid_rate_rows,
    invalid_rate_rows = 0 AS passed
FROM aggregate_mart_rows
GROUP BY table_name
