WITH used AS (
    SELECT *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_internet_sales)
    UNPIVOT INCLUDE NULLS (key FOR key_column IN (COLUMNS(*)))
    WHERE key IS NOT NULL OR key_column <> 'ship_date_key'
),
members (key, is_inferred) AS (
    SELECT surrogate_key, is_late_arriving FROM dimension_versions
    UNION
    SELECT promotion_key, false FROM dim_promotion
    UNION
    SELECT date_key::VARCHAR, false FROM dim_date
)
SELECT key_column, count(*) AS checked_rows, count(DISTINCT key) AS distinct_keys,
    count(*) FILTER (is_inferred IS NULL) AS missing_rows, count(*) FILTER (is_inferred) AS inferred_rows,
    missing_rows = 0 AS passed
FROM used
LEFT JOIN members USING (key)
GROUP BY key_column
