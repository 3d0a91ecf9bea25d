WITH versions AS (
    SELECT *, lead(start_at) OVER (PARTITION BY table_name, business_key ORDER BY start_at) AS next_start
    FROM dimension_versions
)
SELECT table_name, count(*) AS version_count, count(DISTINCT business_key) AS key_count,
    count(DISTINCT business_key) FILTER (next_start IS NOT NULL) AS changed_keys,
    count(*) FILTER (end_at > next_start) AS overlap_count, overlap_count = 0 AS passed
FROM versions
GROUP BY table_name
