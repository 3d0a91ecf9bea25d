SELECT
    sales_order_id, sales_order_detail_id, sales_order_number,
    order_date, order_year, order_month, order_month_name, customer_id,
    product_name, product_category_name, product_subcategory_name,
    territory_group, territory_name, territory_country_region_code,
    order_quantity, unit_price, gross_sales_amount, discount_amount, net_sales_amount
FROM bi_sales_order_line
