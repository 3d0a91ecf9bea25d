WITH products AS (
    SELECT *
    FROM silver_product JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, product_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
subcategories AS (
    SELECT *
    FROM silver_product_subcategory JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, product_subcategory_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
categories AS (
    SELECT *
    FROM silver_product_category JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, product_category_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
known AS (
    SELECT p.* EXCLUDE (modified_at, row_guid, extracted_at, record_no),
        s.product_subcategory_name, s.product_category_id, c.product_category_name,
        greatest(p.modified_at, s.modified_at, c.modified_at) AS modified_at
    FROM products p
    LEFT JOIN subcategories s ON s.taken_at = p.taken_at AND s.product_subcategory_id = p.product_subcategory_id
    LEFT JOIN categories c ON c.taken_at = p.taken_at AND c.product_category_id = s.product_category_id
),
mentioned AS (
    SELECT taken_at, product_id FROM silver_sales_order_detail JOIN extract_times ON extracted_at <= taken_at
    EXCEPT
    SELECT taken_at, product_id FROM known
)
SELECT *, false AS is_late_arriving, sha256('dim_product|' || product_id || '|' || modified_at) AS product_key
FROM known
UNION ALL BY NAME
SELECT *, true AS is_late_arriving, sha256('dim_product|' || product_id || '|inferred') AS product_key,
    TIMESTAMP '1900-01-01' AS modified_at
FROM mentioned
WHERE product_id IS NOT NULL
