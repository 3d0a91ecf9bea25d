SELECT
    order_year, order_month, order_month_name,
    make_date(order_year, order_month, 1) AS order_month_start_date,
    COLUMNS('_amount$'), discount_rate
FROM bi_sales_monthly
