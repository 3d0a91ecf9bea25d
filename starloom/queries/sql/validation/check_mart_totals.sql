WITH totals AS (
    SELECT
        table_name,
        count(*) AS mart_rows,
        coalesce(sum(COLUMNS('_amount$')), 0),
        coalesce(sum(order_quantity), 0)::BIGINT AS order_quantity,
        sum(order_line_count)::BIGINT AS order_line_count,
        (coalesce(sum(net_sales_amount), 0) - (SELECT coalesce(sum(net_sales_amount), 0) FROM bi_sales_order_line))
            AS net_sales_amount_delta,
        (coalesce(sum(gross_sales_amount), 0) - (SELECT coalesce(sum(gross_sales_amount), 0) FROM bi_sales_order_line))
            AS gross_sales_amount_delta,
        (coalesce(sum(discount_amount), 0) - (SELECT coalesce(sum(discount_amount), 0) FROM bi_sales_order_line))
            AS discount_amount_delta,
        (coalesce(sum(order_quantity), 0) - (SELECT coalesce(sum(order_quantity), 0) FROM bi_sales_order_line))::BIGINT
            AS order_quantity_delta,
        (coalesce(sum(order_line_count), 0) - (SELECT coalesce(sum(1), 0) FROM bi_sales_order_line))::BIGINT
            AS order_line_count_delta
    FROM aggregate_mart_rows
    GROUP BY table_name
)
SELECT *, list_bool_and([delta = 0 FOR delta IN list_value(*COLUMNS('_delta$'))]) AS passed
FROM totals
