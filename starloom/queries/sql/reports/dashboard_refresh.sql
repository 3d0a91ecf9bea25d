SELECT *, row_count > 0 AS has_rows
FROM (
    SELECT 'report_kpi_summary' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_kpi_summary
    UNION ALL BY NAME
    SELECT 'report_monthly_trend' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_monthly_trend
    UNION ALL BY NAME
    SELECT 'report_yearly_summary' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_yearly_summary
    UNION ALL BY NAME
    SELECT 'report_discount_impact' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_discount_impact
    UNION ALL BY NAME
    SELECT 'report_categories' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_categories
    UNION ALL BY NAME
    SELECT 'report_subcategories' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_subcategories
    UNION ALL BY NAME
    SELECT 'report_top_products' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_top_products
    UNION ALL BY NAME
    SELECT 'report_top_discount_products' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_top_discount_products
    UNION ALL BY NAME
    SELECT 'report_territory_groups' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_territory_groups
    UNION ALL BY NAME
    SELECT 'report_territories' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_territories
    UNION ALL BY NAME
    SELECT 'report_territory_discounts' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_territory_discounts
    UNION ALL BY NAME
    SELECT 'report_income_segments' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_income_segments
    UNION ALL BY NAME
    SELECT 'report_education_occupation' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_education_occupation
    UNION ALL BY NAME
    SELECT 'report_top_segments' AS dataset, count(*) AS row_count, sum(COLUMNS('_amount$'))
    FROM report_top_segments
)
