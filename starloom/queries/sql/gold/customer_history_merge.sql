WITH earlier AS (
    SELECT * EXCLUDE (taken_at)
    FROM customer_snapshots
    WHERE taken_at = (SELECT taken_at FROM extract_times ORDER BY taken_at DESC LIMIT 1 OFFSET 1)
),
compared AS (
    SELECT customer_id, o.customer_key AS old_customer_key, n.customer_key AS new_customer_key, list_sort([
        field FOR field IN json_keys(to_json(n))
        IF field NOT IN ('customer_key', 'is_late_arriving') AND o.customer_key IS NOT NULL
            AND (to_json(o) ->> field) IS DISTINCT FROM (to_json(n) ->> field)
    ]) AS changed
    FROM stg_dim_customer n
    LEFT JOIN earlier o USING (customer_id)
)
SELECT customer_id,
    CASE WHEN old_customer_key IS NULL THEN 'inserted' WHEN len(changed) > 0 THEN 'versioned' ELSE 'unchanged' END AS action,
    nullif(array_to_string(changed, ','), '') AS changed_columns, old_customer_key, new_customer_key, start_at
FROM compared
JOIN dim_customer USING (customer_id)
WHERE end_at IS NULL
