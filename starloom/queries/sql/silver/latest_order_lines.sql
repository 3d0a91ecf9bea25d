SELECT *, count(DISTINCT record_no) OVER line AS version_count
FROM silver_sales_order_detail
WINDOW line AS (PARTITION BY sales_order_id, sales_order_detail_id)
QUALIFY row_number() OVER (line ORDER BY modified_at DESC, extracted_at DESC, record_no DESC) = 1
