SELECT * EXCLUDE (order_line_count), rank() OVER (ORDER BY net_sales_amount DESC)::INTEGER AS place
FROM bi_territory_performance
