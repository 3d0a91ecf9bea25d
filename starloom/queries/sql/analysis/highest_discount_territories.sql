SELECT
    territory_country_region_code, territory_group, territory_name,
    COLUMNS('_amount$'), discount_rate, order_count,
    rank() OVER (ORDER BY round(discount_rate, 6) DESC NULLS LAST, discount_amount DESC)::INTEGER AS place
FROM bi_territory_performance
WHERE gross_sales_amount > 0
