SELECT order_year, l.product_category_name AS category_then, coalesce(p.product_category_name, 'Unknown') AS category_now,
    count(*) AS order_line_count, count(DISTINCT product_id) AS product_count, sum(net_sales_amount) AS net_sales_amount
FROM bi_sales_order_line l
JOIN dim_product p USING (product_id)
WHERE p.end_at IS NULL
GROUP BY ALL
