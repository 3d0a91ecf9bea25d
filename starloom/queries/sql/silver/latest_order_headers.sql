SELECT *
FROM silver_sales_order_header
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC) = 1
