WITH shown (table_name, labels) AS (
    SELECT 'bi_sales_monthly', to_json(struct_pack(
        order_year, order_month, order_month_name
    )) FROM bi_sales_monthly
    UNION ALL
    SELECT 'bi_product_performance', to_json(struct_pack(
        product_name, product_category_name, product_subcategory_name
    )) FROM bi_product_performance
    UNION ALL
    SELECT 'bi_territory_performance', to_json(struct_pack(
        territory_country_region_code, territory_group, territory_name
    )) FROM bi_territory_performance
    UNION ALL
    SELECT 'bi_customer_segments', to_json(struct_pack(
        yearly_income, education, occupation, gender, marital_status, home_owner_flag, commute_distance
    )) FROM bi_customer_segments
    UNION ALL
    SELECT 'bi_sales_order_line', to_json(struct_pack(
        order_year, order_month, order_month_name,
        product_name, product_category_name, product_subcategory_name,
        territory_country_region_code, territory_group, territory_name,
        yearly_income, education, occupation, gender, marital_status, home_owner_flag, commute_distance,
        customer_name, promotion_description, order_date
    )) FROM bi_sales_order_line
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER ((labels ->> column_name) IS NULL) AS null_count,
    count(*) FILTER ((labels ->> column_name) = 'Unknown') AS unknown_count, null_count = 0 AS passed
FROM (SELECT *, unnest(json_keys(labels)) AS column_name FROM shown)
GROUP BY table_name, column_name
