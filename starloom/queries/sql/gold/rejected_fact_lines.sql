SELECT sales_order_id, sales_order_detail_id, special_offer_id, territory_id, line_total AS sales_amount, concat_ws(
    ',',
    CASE WHEN due_date IS NULL THEN 'valid_fact_due_date_key' END,
    CASE WHEN promotion_key IS NULL THEN 'valid_fact_promotion_key' END,
    CASE WHEN territory_id IS NULL THEN 'valid_fact_sales_territory_key' END
) AS failed_rules
FROM latest_order_lines
JOIN latest_order_headers USING (sales_order_id)
LEFT JOIN dim_promotion USING (special_offer_id)
WHERE online_order_flag AND failed_rules <> ''
