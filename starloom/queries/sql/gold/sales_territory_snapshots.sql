WITH territories AS (
    SELECT *
    FROM silver_sales_territory JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, territory_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
known AS (
    SELECT * EXCLUDE (row_guid, extracted_at, record_no) FROM territories
),
mentioned AS (
    SELECT taken_at, territory_id FROM silver_sales_order_header JOIN extract_times ON extracted_at <= taken_at
    EXCEPT
    SELECT taken_at, territory_id FROM known
)
SELECT *, false AS is_late_arriving, sha256('dim_sales_territory|' || territory_id || '|' || modified_at) AS sales_territory_key
FROM known
UNION ALL BY NAME
SELECT *, true AS is_late_arriving, sha256('dim_sales_territory|' || territory_id || '|inferred') AS sales_territory_key,
    TIMESTAMP '1900-01-01' AS modified_at
FROM mentioned
WHERE territory_id IS NOT NULL
