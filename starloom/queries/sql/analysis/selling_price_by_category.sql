SELECT
    product_category_name,
    sum(net_sales_amount) AS net_sales_amount,
    sum(order_quantity)::BIGINT AS order_quantity,
    sum(net_sales_amount)::DOUBLE / nullif(sum(order_quantity), 0) AS average_selling_price
FROM bi_product_performance
GROUP BY ALL
