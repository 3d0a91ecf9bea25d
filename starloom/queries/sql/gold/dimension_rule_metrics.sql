WITH members (member_of, business_key, surrogate_key, modified_at) AS (
    SELECT 'customer', customer_id, customer_key, modified_at FROM stg_dim_customer
    UNION ALL
    SELECT 'product', product_id, product_key, modified_at FROM stg_dim_product
    UNION ALL
    SELECT 'currency', currency_rate_id, currency_key, modified_at FROM stg_dim_currency
    UNION ALL
    SELECT 'sales_territory', territory_id, sales_territory_key, modified_at FROM stg_dim_sales_territory
    UNION ALL
    SELECT 'promotion', special_offer_id, promotion_key, modified_at FROM dim_promotion
),
rules AS (
    FROM unnest(['customer', 'product', 'currency', 'sales_territory', 'promotion']) AS dimensions(subject),
        unnest(['business_key', 'surrogate_key', 'modified_at']) AS needs(need)
)
SELECT 'stg_dim_' || subject AS table_name, 'valid_' || subject || '_' || need AS rule_name,
    CASE need
        WHEN 'business_key' THEN count(business_key)
        WHEN 'surrogate_key' THEN count(surrogate_key)
        ELSE count(modified_at)
    END AS passed_rows,
    count(member_of) - passed_rows AS failed_rows
FROM rules LEFT JOIN members ON member_of = subject
GROUP BY subject, need
