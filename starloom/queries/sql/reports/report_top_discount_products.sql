SELECT
    row_number() OVER (
        ORDER BY round(discount_rate, 6) DESC NULLS LAST, net_sales_amount DESC,
            product_id, product_category_name, product_subcategory_name, product_name,
            product_line, product_class, product_style, product_color
    )::INTEGER AS place,
    product_id, product_name, product_category_name, product_subcategory_name,
    COLUMNS('_amount$'), discount_rate, order_count
FROM bi_product_performance
WHERE order_count >= 10
QUALIFY place <= 25
