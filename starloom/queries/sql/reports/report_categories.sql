SELECT
    product_category_name,
    sum(COLUMNS('_amount$')),
    sum(COLUMNS('^order_(quantity|count)$'))::BIGINT,
    count(DISTINCT product_id) AS product_count,
    sum(net_sales_amount)::DOUBLE / nullif(sum(order_count), 0) AS average_order_value,
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate,
    rank() OVER (ORDER BY sum(net_sales_amount) DESC)::INTEGER AS place
FROM bi_product_performance
GROUP BY product_category_name
