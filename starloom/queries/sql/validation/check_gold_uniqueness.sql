WITH keyed (table_name, key, is_checked) AS (
    SELECT 'dim_date', [date_key], true FROM dim_date
    UNION ALL
    SELECT 'dim_promotion', [special_offer_id], true FROM dim_promotion
    UNION ALL
    SELECT 'fact_internet_sales', [sales_order_id, sales_order_detail_id], true FROM fact_internet_sales
    UNION ALL
    SELECT table_name, [business_key], end_at IS NULL FROM dimension_versions
),
per_key AS (
    SELECT table_name, count(*) AS all_rows, count(*) FILTER (is_checked) AS checked FROM keyed GROUP BY table_name, key
)
SELECT table_name, sum(all_rows)::BIGINT AS row_count, sum(checked)::BIGINT AS checked_rows,
    count(*) FILTER (checked > 0) AS key_count, count(*) FILTER (checked > 1) AS duplicate_keys, max(checked) <= 1 AS passed
FROM per_key
GROUP BY table_name
