SELECT
    territory_country_region_code, territory_group, territory_name,
    COLUMNS('_amount$'), discount_rate,
    rank() OVER (ORDER BY round(discount_rate, 6) DESC NULLS LAST, net_sales_amount DESC)::INTEGER AS place
FROM bi_territory_performance
