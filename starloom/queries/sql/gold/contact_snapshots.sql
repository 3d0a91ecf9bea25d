WITH accounts AS (
    SELECT *
    FROM silver_sales_customer JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, customer_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
mailboxes AS (
    SELECT *, max(modified_at) OVER (PARTITION BY taken_at, business_entity_id) AS email_modified_at
    FROM silver_person_email_address JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, business_entity_id ORDER BY email_address_id DESC, modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
last_orders AS (
    SELECT *, max(modified_at) OVER (PARTITION BY taken_at, customer_id) AS order_modified_at
    FROM silver_sales_order_header JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, customer_id ORDER BY sales_order_id DESC, modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
)
SELECT c.*, m.email_address, m.email_modified_at, o.ship_to_address_id AS address_id, o.order_modified_at
FROM accounts c
LEFT JOIN mailboxes m ON m.taken_at = c.taken_at AND m.business_entity_id = c.person_id
LEFT JOIN last_orders o ON o.taken_at = c.taken_at AND o.customer_id = c.customer_id
