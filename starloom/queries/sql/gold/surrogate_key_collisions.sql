SELECT table_name, surrogate_key, business_key, count(*) AS version_count,
    min(start_at) AS first_start_at, max(start_at) AS last_start_at
FROM dimension_versions
GROUP BY ALL
HAVING count(*) > 1
