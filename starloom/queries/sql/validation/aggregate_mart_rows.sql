SELECT 'bi_sales_monthly' AS table_name, * FROM bi_sales_monthly
UNION ALL BY NAME
SELECT 'bi_product_performance' AS table_name, * FROM bi_product_performance
UNION ALL BY NAME
SELECT 'bi_territory_performance' AS table_name, * FROM bi_territory_performance
UNION ALL BY NAME
SELECT 'bi_customer_segments' AS table_name, * FROM bi_customer_segments
