SELECT
    education, occupation,
    sum(COLUMNS('_amount$')),
    sum(COLUMNS('^order_(quantity|count)$'))::BIGINT,
    sum(customer_count)::BIGINT AS segment_customer_count_sum,
    sum(net_sales_amount)::DOUBLE / nullif(sum(order_count), 0) AS average_order_value,
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate,
    rank() OVER (ORDER BY sum(net_sales_amount) DESC)::INTEGER AS place
FROM bi_customer_segments
GROUP BY education, occupation
