SELECT
    row_number() OVER (
        ORDER BY round(discount_rate, 6) DESC NULLS LAST, discount_amount DESC,
            product_id, product_category_name, product_subcategory_name, product_name,
            product_line, product_class, product_style, product_color
    )::INTEGER AS place,
    product_name, product_category_name, product_subcategory_name,
    COLUMNS('_amount$'), discount_rate, order_quantity, order_count
FROM bi_product_performance
WHERE gross_sales_amount > 0
QUALIFY place <= 25
