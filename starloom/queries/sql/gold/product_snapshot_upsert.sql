SELECT taken_at AS snapshot_at, product_id,
    CASE WHEN state_before IS NULL THEN 'insert' WHEN state IS NULL THEN 'delete' ELSE 'update' END AS action,
    state.product_name, state.list_price, state.modified_at
FROM product_dump_grid
WHERE state IS DISTINCT FROM state_before OR row_guid IS DISTINCT FROM row_guid_before
