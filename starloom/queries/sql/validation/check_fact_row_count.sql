SELECT *, fact_rows - source_grains AS grain_count_delta, fact_rows = source_grains AS passed
FROM (
    SELECT count(DISTINCT (sales_order_id, sales_order_detail_id)) AS source_grains,
        (SELECT count(*) FROM fact_internet_sales) AS fact_rows
    FROM silver_sales_order_detail
    WHERE sales_order_id IN (SELECT sales_order_id FROM silver_sales_order_header WHERE online_order_flag)
)
