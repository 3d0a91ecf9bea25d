SELECT 'silver_sales_order_header' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_order_header
UNION ALL
SELECT 'silver_sales_order_detail' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_order_detail
UNION ALL
SELECT 'silver_sales_customer' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_customer
UNION ALL
SELECT 'silver_sales_territory' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_territory
UNION ALL
SELECT 'silver_sales_special_offer' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_special_offer
UNION ALL
SELECT 'silver_sales_special_offer_product' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_special_offer_product
UNION ALL
SELECT 'silver_sales_currency_rate' AS table_name, record_no, extracted_at, verdicts FROM judged_sales_currency_rate
UNION ALL
SELECT 'silver_person' AS table_name, record_no, extracted_at, verdicts FROM judged_person
UNION ALL
SELECT 'silver_person_email_address' AS table_name, record_no, extracted_at, verdicts FROM judged_person_email_address
UNION ALL
SELECT 'silver_person_address' AS table_name, record_no, extracted_at, verdicts FROM judged_person_address
UNION ALL
SELECT 'silver_person_state_province' AS table_name, record_no, extracted_at, verdicts FROM judged_person_state_province
UNION ALL
SELECT 'silver_person_country_region' AS table_name, record_no, extracted_at, verdicts FROM judged_person_country_region
UNION ALL
SELECT 'silver_product' AS table_name, record_no, extracted_at, verdicts FROM judged_product
UNION ALL
SELECT 'silver_product_subcategory' AS table_name, record_no, extracted_at, verdicts FROM judged_product_subcategory
UNION ALL
SELECT 'silver_product_category' AS table_name, record_no, extracted_at, verdicts FROM judged_product_category
