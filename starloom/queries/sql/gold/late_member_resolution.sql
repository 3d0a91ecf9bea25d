WITH borne AS (
    SELECT unnest([product_key, customer_key, currency_key, sales_territory_key]) AS surrogate_key
    FROM fact_internet_sales
)
SELECT v.table_name, v.business_key, v.surrogate_key AS inferred_key, v.start_at AS inferred_at,
    v.end_at AS resolved_at, n.surrogate_key AS resolved_key,
    (SELECT count(*) FROM borne WHERE borne.surrogate_key = v.surrogate_key) AS fact_rows
FROM dimension_versions v
LEFT JOIN dimension_versions n ON n.table_name = v.table_name AND n.business_key = v.business_key AND n.start_at = v.end_at
WHERE v.is_late_arriving
