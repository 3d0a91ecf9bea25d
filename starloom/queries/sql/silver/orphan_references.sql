WITH uses (table_name, column_name, parent, missing_value, extracted_at) AS (
    SELECT 'silver_sales_order_detail', 'sales_order_id', 'silver_sales_order_header',
        sales_order_id::VARCHAR, extracted_at FROM silver_sales_order_detail
    UNION ALL
    SELECT 'silver_sales_order_detail', 'product_id', 'silver_product',
        product_id::VARCHAR, extracted_at FROM silver_sales_order_detail
    UNION ALL
    SELECT 'silver_sales_order_detail', 'special_offer_id', 'silver_sales_special_offer',
        special_offer_id::VARCHAR, extracted_at FROM silver_sales_order_detail
    UNION ALL
    SELECT 'silver_sales_order_header', 'customer_id', 'silver_sales_customer',
        customer_id::VARCHAR, extracted_at FROM silver_sales_order_header
    UNION ALL
    SELECT 'silver_sales_order_header', 'territory_id', 'silver_sales_territory',
        territory_id::VARCHAR, extracted_at FROM silver_sales_order_header
    UNION ALL
    SELECT 'silver_sales_order_header', 'currency_rate_id', 'silver_sales_currency_rate',
        currency_rate_id::VARCHAR, extracted_at FROM silver_sales_order_header
    UNION ALL
    SELECT 'silver_sales_order_header', 'ship_to_address_id', 'silver_person_address',
        ship_to_address_id::VARCHAR, extracted_at FROM silver_sales_order_header
    UNION ALL
    SELECT 'silver_sales_customer', 'person_id', 'silver_person',
        person_id::VARCHAR, extracted_at FROM silver_sales_customer
    UNION ALL
    SELECT 'silver_person_address', 'state_province_id', 'silver_person_state_province',
        state_province_id::VARCHAR, extracted_at FROM silver_person_address
    UNION ALL
    SELECT 'silver_person_state_province', 'country_region_code', 'silver_person_country_region',
        country_region_code::VARCHAR, extracted_at FROM silver_person_state_province
    UNION ALL
    SELECT 'silver_product', 'product_subcategory_id', 'silver_product_subcategory',
        product_subcategory_id::VARCHAR, extracted_at FROM silver_product
    UNION ALL
    SELECT 'silver_product_subcategory', 'product_category_id', 'silver_product_category',
        product_category_id::VARCHAR, extracted_at FROM silver_product_subcategory
),
delivered (parent, id, verdicts) AS (
    SELECT 'silver_sales_order_header', sales_order_id::VARCHAR, verdicts FROM judged_sales_order_header
    UNION ALL
    SELECT 'silver_product', product_id::VARCHAR, verdicts FROM judged_product
    UNION ALL
    SELECT 'silver_sales_special_offer', special_offer_id::VARCHAR, verdicts FROM judged_sales_special_offer
    UNION ALL
    SELECT 'silver_sales_customer', customer_id::VARCHAR, verdicts FROM judged_sales_customer
    UNION ALL
    SELECT 'silver_sales_territory', territory_id::VARCHAR, verdicts FROM judged_sales_territory
    UNION ALL
    SELECT 'silver_sales_currency_rate', currency_rate_id::VARCHAR, verdicts FROM judged_sales_currency_rate
    UNION ALL
    SELECT 'silver_person_address', address_id::VARCHAR, verdicts FROM judged_person_address
    UNION ALL
    SELECT 'silver_person', business_entity_id::VARCHAR, verdicts FROM judged_person
    UNION ALL
    SELECT 'silver_person_state_province', state_province_id::VARCHAR, verdicts FROM judged_person_state_province
    UNION ALL
    SELECT 'silver_person_country_region', country_region_code::VARCHAR, verdicts FROM judged_person_country_region
    UNION ALL
    SELECT 'silver_product_subcategory', product_subcategory_id::VARCHAR, verdicts FROM judged_product_subcategory
    UNION ALL
    SELECT 'silver_product_category', product_category_id::VARCHAR, verdicts FROM judged_product_category
),
kept AS (FROM delivered WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)]))
SELECT table_name, column_name, missing_value, count(*) AS row_count, min(extracted_at) AS first_extracted_at, cause
FROM (
    SELECT *, if(EXISTS (FROM delivered WHERE delivered.parent = uses.parent AND id = missing_value), 'rejected', 'absent') AS cause
    FROM uses
    WHERE missing_value IS NOT NULL AND NOT EXISTS (FROM kept WHERE kept.parent = uses.parent AND id = missing_value)
)
GROUP BY ALL
