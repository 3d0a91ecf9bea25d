SELECT
    row_number() OVER (
        ORDER BY net_sales_amount DESC,
            product_id, product_category_name, product_subcategory_name, product_name,
            product_line, product_class, product_style, product_color
    )::INTEGER AS place,
    * EXCLUDE (order_line_count)
FROM bi_product_performance
QUALIFY place <= 25
