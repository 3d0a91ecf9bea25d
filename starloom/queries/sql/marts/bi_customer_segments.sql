SELECT
    yearly_income, education, occupation, gender, marital_status, home_owner_flag, commute_distance,
    count(*) AS order_line_count,
    count(DISTINCT sales_order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(order_quantity)::BIGINT AS order_quantity,
    sum(net_sales_amount) AS net_sales_amount,
    sum(gross_sales_amount) AS gross_sales_amount,
    sum(discount_amount) AS discount_amount,
    sum(net_sales_amount)::DOUBLE / count(DISTINCT sales_order_id) AS average_order_value,
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate
FROM bi_sales_order_line
GROUP BY ALL
