SELECT
    sum(COLUMNS('_amount$')),
    sum(COLUMNS('^order_(quantity|count)$'))::BIGINT,
    (SELECT count(DISTINCT customer_id) FROM bi_sales_order_line) AS customer_count,
    sum(net_sales_amount)::DOUBLE / nullif(sum(order_count), 0) AS average_order_value,
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate
FROM bi_sales_monthly
