-- The fact as it stands after each extract, with the start of every dimension version it chose.
WITH headers AS (
    SELECT *
    FROM silver_sales_order_header JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, sales_order_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
lines AS (
    SELECT *
    FROM silver_sales_order_detail JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, sales_order_id, sales_order_detail_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
sales AS (
    SELECT l.* REPLACE (greatest(l.modified_at, h.modified_at) AS modified_at),
        h.sales_order_number, h.order_date, h.due_date, h.ship_date, h.customer_id, h.territory_id,
        coalesce(h.currency_rate_id, -1) AS currency_rate_id, least(h.order_date, l.taken_at) AS known_at
    FROM lines l
    JOIN headers h USING (taken_at, sales_order_id)
    SEMI JOIN silver_sales_special_offer o ON o.special_offer_id = l.special_offer_id AND o.extracted_at <= l.taken_at
    WHERE h.online_order_flag AND h.due_date IS NOT NULL
),
chosen AS (
    SELECT *,
        coalesce(
            (SELECT max(start_at) FROM dim_product d WHERE d.product_id = s.product_id AND start_at <= known_at),
            (SELECT min(start_at) FROM dim_product d WHERE d.product_id = s.product_id)
        ) AS product_start,
        coalesce(
            (SELECT max(start_at) FROM dim_customer d WHERE d.customer_id = s.customer_id AND start_at <= known_at),
            (SELECT min(start_at) FROM dim_customer d WHERE d.customer_id = s.customer_id)
        ) AS customer_start,
        coalesce(
            (SELECT max(start_at) FROM dim_currency d WHERE d.currency_rate_id = s.currency_rate_id AND start_at <= known_at),
            (SELECT min(start_at) FROM dim_currency d WHERE d.currency_rate_id = s.currency_rate_id)
        ) AS currency_start,
        coalesce(
            (SELECT max(start_at) FROM dim_sales_territory d WHERE d.territory_id = s.territory_id AND start_at <= known_at),
            (SELECT min(start_at) FROM dim_sales_territory d WHERE d.territory_id = s.territory_id)
        ) AS sales_territory_start
    FROM sales s
)
SELECT taken_at, sales_order_id, sales_order_detail_id, sales_order_number,
    product_key, customer_key, promotion_key, currency_key, sales_territory_key,
    strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
    strftime(due_date, '%Y%m%d')::INTEGER AS due_date_key,
    strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
    order_quantity, unit_price, line_total AS sales_amount,
    (unit_price::DECIMAL(29, 4) * order_quantity)::DECIMAL(29, 4) AS sales_amount_before_discount,
    round(unit_price::DECIMAL(29, 4) * order_quantity * unit_price_discount, 6) AS discount_amount,
    s.modified_at,
    struct_pack(product_start, customer_start, currency_start, sales_territory_start) AS versions
FROM chosen s
JOIN dim_promotion USING (special_offer_id)
JOIN dim_product p ON p.product_id = s.product_id AND p.start_at = product_start
JOIN dim_customer c ON c.customer_id = s.customer_id AND c.start_at = customer_start
JOIN dim_currency r ON r.currency_rate_id = s.currency_rate_id AND r.start_at = currency_start
JOIN dim_sales_territory t ON t.territory_id = s.territory_id AND t.start_at = sales_territory_start
