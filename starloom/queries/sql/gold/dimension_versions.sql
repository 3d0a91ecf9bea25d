SELECT 'dim_product' AS table_name, product_id AS business_key, product_key AS surrogate_key,
    is_late_arriving, start_at, end_at
FROM dim_product
UNION ALL
SELECT 'dim_customer' AS table_name, customer_id AS business_key, customer_key AS surrogate_key,
    is_late_arriving, start_at, end_at
FROM dim_customer
UNION ALL
SELECT 'dim_currency' AS table_name, currency_rate_id AS business_key, currency_key AS surrogate_key,
    is_late_arriving, start_at, end_at
FROM dim_currency
UNION ALL
SELECT 'dim_sales_territory' AS table_name, territory_id AS business_key, sales_territory_key AS surrogate_key,
    is_late_arriving, start_at, end_at
FROM dim_sales_territory
