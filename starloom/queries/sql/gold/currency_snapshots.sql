WITH rates AS (
    SELECT *
    FROM silver_sales_currency_rate JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, currency_rate_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
known AS (
    SELECT * EXCLUDE (extracted_at, record_no) FROM rates
),
mentioned AS (
    SELECT taken_at, coalesce(currency_rate_id, -1) AS currency_rate_id
    FROM silver_sales_order_header JOIN extract_times ON extracted_at <= taken_at
    EXCEPT
    SELECT taken_at, currency_rate_id FROM known
)
SELECT *, false AS is_late_arriving, sha256('dim_currency|' || currency_rate_id || '|' || modified_at) AS currency_key
FROM known
UNION ALL BY NAME
SELECT *, true AS is_late_arriving, sha256('dim_currency|' || currency_rate_id || '|inferred') AS currency_key,
    TIMESTAMP '1900-01-01' AS modified_at
FROM mentioned
WHERE currency_rate_id IS NOT NULL
