WITH turns AS (
    SELECT product_id, state, taken_at AS start_at, lead(taken_at) OVER (PARTITION BY product_id ORDER BY taken_at) AS end_at
    FROM product_dump_grid
    WHERE state IS DISTINCT FROM state_before
)
SELECT product_id, state.*, start_at, end_at, (
    SELECT arg_max_null(row_guid, taken_at)
    FROM product_dump_grid g
    WHERE g.product_id = turns.product_id AND taken_at < coalesce(end_at, 'infinity')
) AS row_guid
FROM turns
WHERE state IS NOT NULL
