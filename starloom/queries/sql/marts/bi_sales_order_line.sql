SELECT
    sales_order_id, sales_order_detail_id, sales_order_number,
    f.product_key, p.product_id,
    coalesce(p.product_name, 'Unknown') AS product_name,
    coalesce(p.product_category_name, 'Unknown') AS product_category_name,
    coalesce(p.product_subcategory_name, 'Unknown') AS product_subcategory_name,
    coalesce(p.product_line, 'Unknown') AS product_line,
    coalesce(p.class, 'Unknown') AS product_class,
    coalesce(p.style, 'Unknown') AS product_style,
    coalesce(p.color, 'Unknown') AS product_color,
    f.customer_key, c.customer_id,
    coalesce(nullif(trim(concat_ws(' ', first_name, middle_name, last_name), ' '), ''), 'Unknown') AS customer_name,
    coalesce(c.yearly_income, 'Unknown') AS yearly_income,
    coalesce(c.education, 'Unknown') AS education,
    coalesce(c.occupation, 'Unknown') AS occupation,
    coalesce(c.gender, 'Unknown') AS gender,
    coalesce(c.marital_status, 'Unknown') AS marital_status,
    coalesce(c.home_owner_flag::VARCHAR, 'Unknown') AS home_owner_flag,
    coalesce(c.commute_distance, 'Unknown') AS commute_distance,
    coalesce(c.city, 'Unknown') AS customer_city,
    coalesce(c.state_province_name, 'Unknown') AS customer_state_province,
    coalesce(c.country_region_name, 'Unknown') AS customer_country_region,
    promotion_key, o.special_offer_id,
    coalesce(o.description, 'Unknown') AS promotion_description,
    coalesce(o.promotion_type, 'Unknown') AS promotion_type,
    coalesce(o.promotion_category, 'Unknown') AS promotion_category,
    f.currency_key, r.currency_rate_id,
    coalesce(r.from_currency_code, 'Base') AS from_currency_code,
    coalesce(r.to_currency_code, 'Base') AS to_currency_code,
    f.sales_territory_key, t.territory_id,
    coalesce(t.territory_name, 'Unknown') AS territory_name,
    coalesce(t.territory_group, 'Unknown') AS territory_group,
    coalesce(t.country_region_code, 'Unknown') AS territory_country_region_code,
    order_date_key, ordered.date AS order_date, ordered.year AS order_year, ordered.quarter AS order_quarter,
    ordered.month AS order_month, ordered.month_name AS order_month_name,
    due_date_key, due.date AS due_date, ship_date_key, shipped.date AS ship_date,
    order_quantity, unit_price, sales_amount_before_discount AS gross_sales_amount, sales_amount AS net_sales_amount,
    discount_amount, discount_amount::DOUBLE / nullif(sales_amount_before_discount, 0)::DOUBLE AS discount_rate,
    f.modified_at
FROM fact_snapshots f
JOIN dim_promotion o USING (promotion_key)
JOIN dim_product p ON p.product_key = f.product_key AND p.start_at = versions.product_start
JOIN dim_customer c ON c.customer_key = f.customer_key AND c.start_at = versions.customer_start
JOIN dim_currency r ON r.currency_key = f.currency_key AND r.start_at = versions.currency_start
JOIN dim_sales_territory t ON t.sales_territory_key = f.sales_territory_key AND t.start_at = versions.sales_territory_start
JOIN dim_date ordered ON ordered.date_key = order_date_key
JOIN dim_date due ON due.date_key = due_date_key
LEFT JOIN dim_date shipped ON shipped.date_key = ship_date_key
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
