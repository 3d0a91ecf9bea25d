SELECT * EXCLUDE (order_line_count), make_date(order_year, order_month, 1) AS order_month_start_date
FROM bi_sales_monthly
