SELECT 'report_kpi_summary' AS dataset, '' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_kpi_summary
UNION ALL BY NAME
SELECT 'report_monthly_trend' AS dataset, 'order_year' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_monthly_trend
WHERE order_year IN (2023, 2024)
UNION ALL BY NAME
SELECT 'report_yearly_summary' AS dataset, 'order_year' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_yearly_summary
WHERE order_year IN (2023, 2024)
UNION ALL BY NAME
SELECT 'report_discount_impact' AS dataset, 'order_year' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_discount_impact
WHERE order_year IN (2023, 2024)
UNION ALL BY NAME
SELECT 'report_categories' AS dataset, 'product_category_name' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_categories
WHERE product_category_name IN ('Garden', 'Kitchen')
UNION ALL BY NAME
SELECT 'report_subcategories' AS dataset, 'product_category_name' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_subcategories
WHERE product_category_name IN ('Garden', 'Kitchen')
UNION ALL BY NAME
SELECT 'report_top_products' AS dataset, 'product_category_name' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_top_products
WHERE product_category_name IN ('Garden', 'Kitchen')
UNION ALL BY NAME
SELECT 'report_top_discount_products' AS dataset, 'product_category_name' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_top_discount_products
WHERE product_category_name IN ('Garden', 'Kitchen')
UNION ALL BY NAME
SELECT 'report_territory_groups' AS dataset, 'territory_group' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_territory_groups
WHERE territory_group IN ('Inner Coast', 'High Moors')
UNION ALL BY NAME
SELECT 'report_territories' AS dataset, 'territory_group' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_territories
WHERE territory_group IN ('Inner Coast', 'High Moors')
UNION ALL BY NAME
SELECT 'report_territory_discounts' AS dataset, 'territory_group' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_territory_discounts
WHERE territory_group IN ('Inner Coast', 'High Moors')
UNION ALL BY NAME
SELECT 'report_income_segments' AS dataset, '' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_income_segments
UNION ALL BY NAME
SELECT 'report_education_occupation' AS dataset, 'education' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_education_occupation
WHERE education IN ('First Degree', 'Secondary')
UNION ALL BY NAME
SELECT 'report_top_segments' AS dataset, 'education' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM report_top_segments
WHERE education IN ('First Degree', 'Secondary')
UNION ALL BY NAME
SELECT 'bi_sales_order_line' AS dataset, 'education,order_year,product_category_name,territory_group' AS applied_filters,
    count(*) AS row_count, sum(COLUMNS('_amount$'))
FROM bi_sales_order_line
WHERE education IN ('First Degree', 'Secondary')
    AND order_year IN (2023, 2024)
    AND product_category_name IN ('Garden', 'Kitchen')
    AND territory_group IN ('Inner Coast', 'High Moors')
