WITH versions AS (
    SELECT *, start_at = min(start_at) OVER (PARTITION BY product_id) AS is_first FROM product_snapshot_history
)
SELECT sales_order_id, sales_order_detail_id, l.product_id, order_date,
    CASE
        WHEN order_date >= start_at THEN 'in_force'
        WHEN order_date < start_at THEN 'before_first'
        WHEN l.product_id IN (SELECT product_id FROM versions) THEN 'gap'
        ELSE 'unknown'
    END AS outcome,
    start_at AS version_start_at, list_price, standard_cost
FROM latest_order_lines l
JOIN latest_order_headers USING (sales_order_id)
LEFT JOIN versions v
    ON v.product_id = l.product_id AND (is_first OR start_at <= order_date) AND order_date < coalesce(end_at, 'infinity')
