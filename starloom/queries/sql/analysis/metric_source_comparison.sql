WITH mart_rows (dimension, member, order_count, customer_count) AS (
    SELECT 'order_year', order_year::VARCHAR, order_count, customer_count FROM bi_sales_monthly
    UNION ALL
    SELECT 'product_category_name', product_category_name::VARCHAR, order_count, customer_count FROM bi_product_performance
    UNION ALL
    SELECT 'territory_group', territory_group::VARCHAR, order_count, customer_count FROM bi_territory_performance
    UNION ALL
    SELECT 'yearly_income', yearly_income::VARCHAR, order_count, customer_count FROM bi_customer_segments
),
summed AS (
    SELECT dimension, member, sum(order_count)::BIGINT AS summed_order_count,
        sum(customer_count)::BIGINT AS summed_customer_count
    FROM mart_rows
    GROUP BY ALL
),
counted AS (
    SELECT dimension, member, count(DISTINCT sales_order_id) AS distinct_order_count,
        count(DISTINCT customer_id) AS distinct_customer_count
    FROM (SELECT * REPLACE (order_year::VARCHAR AS order_year) FROM bi_sales_order_line)
    UNPIVOT (member FOR dimension IN (order_year, product_category_name, territory_group, yearly_income))
    GROUP BY ALL
)
SELECT * FROM summed JOIN counted USING (dimension, member)
