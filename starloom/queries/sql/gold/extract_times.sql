SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_order_header
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_order_detail
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_customer
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_person
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_email_address
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_address
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_product
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_special_offer
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_currency_rate
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_territory
UNION
SELECT extracted_at::TIMESTAMP AS taken_at FROM raw_lookup
