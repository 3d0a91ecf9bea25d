WITH per_key (table_name, records) AS (
    SELECT 'silver_sales_order_header', count(*) FROM silver_sales_order_header GROUP BY sales_order_id
    UNION ALL
    SELECT 'silver_sales_order_detail', count(*) FROM silver_sales_order_detail GROUP BY sales_order_id, sales_order_detail_id
    UNION ALL
    SELECT 'silver_sales_customer', count(*) FROM silver_sales_customer GROUP BY customer_id
    UNION ALL
    SELECT 'silver_sales_territory', count(*) FROM silver_sales_territory GROUP BY territory_id
    UNION ALL
    SELECT 'silver_sales_special_offer', count(*) FROM silver_sales_special_offer GROUP BY special_offer_id
    UNION ALL
    SELECT 'silver_sales_special_offer_product', count(*) FROM silver_sales_special_offer_product GROUP BY special_offer_id, product_id
    UNION ALL
    SELECT 'silver_sales_currency_rate', count(*) FROM silver_sales_currency_rate GROUP BY currency_rate_id
    UNION ALL
    SELECT 'silver_person', count(*) FROM silver_person GROUP BY business_entity_id
    UNION ALL
    SELECT 'silver_person_email_address', count(*) FROM silver_person_email_address GROUP BY business_entity_id, email_address_id
    UNION ALL
    SELECT 'silver_person_address', count(*) FROM silver_person_address GROUP BY address_id
    UNION ALL
    SELECT 'silver_person_state_province', count(*) FROM silver_person_state_province GROUP BY state_province_id
    UNION ALL
    SELECT 'silver_person_country_region', count(*) FROM silver_person_country_region GROUP BY country_region_code
    UNION ALL
    SELECT 'silver_product', count(*) FROM silver_product GROUP BY product_id
    UNION ALL
    SELECT 'silver_product_subcategory', count(*) FROM silver_product_subcategory GROUP BY product_subcategory_id
    UNION ALL
    SELECT 'silver_product_category', count(*) FROM silver_product_category GROUP BY product_category_id
)
SELECT table_name, sum(records)::BIGINT AS row_count, count(*) AS key_count,
    count(*) FILTER (records > 1) AS duplicate_keys, max(records) AS max_record_count, max(records) = 1 AS is_unique
FROM per_key
GROUP BY table_name
