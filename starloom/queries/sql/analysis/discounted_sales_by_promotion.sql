SELECT
    special_offer_id, promotion_description, promotion_type, promotion_category,
    count(*) AS order_line_count,
    count(DISTINCT sales_order_id) AS order_count,
    sum(COLUMNS('_amount$')),
    sum(discount_amount)::DOUBLE / nullif(sum(gross_sales_amount), 0)::DOUBLE AS discount_rate,
    count(*) FILTER (round(discount_rate, 6) >= 0.15) AS high_discount_line_count,
    coalesce(sum(net_sales_amount) FILTER (round(discount_rate, 6) >= 0.15), 0) AS high_discount_net_sales_amount
FROM bi_sales_order_line
WHERE discount_amount > 0
GROUP BY ALL
