SELECT
    dimension, member,
    sum(COLUMNS('_amount$')),
    sum(order_quantity)::BIGINT AS order_quantity,
    count(DISTINCT sales_order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(net_sales_amount)::DOUBLE / count(DISTINCT sales_order_id) AS average_order_value,
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate,
    sum(net_sales_amount)::DOUBLE / nullif(sum(order_quantity), 0) AS average_selling_price
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM bi_sales_order_line)
UNPIVOT (member FOR dimension IN (
    month, product_category_name, product_subcategory_name, product_name, territory_group, territory_name,
    territory_country_region_code, yearly_income, education, occupation
))
GROUP BY dimension, member
