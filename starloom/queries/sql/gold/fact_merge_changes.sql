WITH earlier AS (
    SELECT * EXCLUDE (taken_at, versions)
    FROM fact_snapshots
    WHERE taken_at = (SELECT taken_at FROM extract_times ORDER BY taken_at DESC LIMIT 1 OFFSET 1)
)
SELECT sales_order_id, sales_order_detail_id,
    CASE WHEN o.sales_amount IS NULL THEN 'insert' WHEN n.sales_amount IS NULL THEN 'delete' ELSE 'update' END AS action,
    o.order_date_key AS old_order_date_key, n.order_date_key AS new_order_date_key,
    o.sales_amount AS old_sales_amount, n.sales_amount AS new_sales_amount
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM fact_internet_sales) o
FULL JOIN (SELECT * FROM fact_internet_sales EXCEPT SELECT * FROM earlier) n USING (sales_order_id, sales_order_detail_id)
