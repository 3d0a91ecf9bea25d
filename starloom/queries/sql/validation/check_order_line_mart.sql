WITH totals AS (
    SELECT
        (SELECT count(*) FROM fact_internet_sales) AS fact_rows,
        count(*) AS bi_rows,
        count(*) - (SELECT count(*) FROM fact_internet_sales) AS row_count_delta,
        (SELECT count(*) FROM (SELECT 1 FROM bi_sales_order_line GROUP BY sales_order_id, sales_order_detail_id HAVING count(*) > 1))
            AS duplicate_bi_grains,
        coalesce(sum(COLUMNS('_amount$')), 0),
        coalesce(sum(order_quantity), 0)::BIGINT AS order_quantity,
        (coalesce(sum(gross_sales_amount), 0) - (SELECT coalesce(sum(sales_amount_before_discount), 0) FROM fact_internet_sales))
            AS gross_sales_amount_delta,
        (coalesce(sum(net_sales_amount), 0) - (SELECT coalesce(sum(sales_amount), 0) FROM fact_internet_sales))
            AS net_sales_amount_delta,
        (coalesce(sum(discount_amount), 0) - (SELECT coalesce(sum(discount_amount), 0) FROM fact_internet_sales))
            AS discount_amount_delta,
        (coalesce(sum(order_quantity), 0) - (SELECT coalesce(sum(order_quantity), 0) FROM fact_internet_sales))::BIGINT
            AS order_quantity_delta
    FROM bi_sales_order_line
)
SELECT *, duplicate_bi_grains = 0 AND list_bool_and([delta = 0 FOR delta IN list_value(*COLUMNS('_delta$'))]) AS passed
FROM totals
