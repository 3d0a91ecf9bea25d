SELECT
    row_number() OVER (
        ORDER BY net_sales_amount,
            product_id, product_category_name, product_subcategory_name, product_name,
            product_line, product_class, product_style, product_color
    )::INTEGER AS place,
    product_id, product_name, product_category_name, product_subcategory_name,
    COLUMNS('_amount$'), discount_rate, order_quantity, order_count
FROM bi_product_performance
WHERE round(discount_rate, 6) >= 0.15
QUALIFY place <= 25
