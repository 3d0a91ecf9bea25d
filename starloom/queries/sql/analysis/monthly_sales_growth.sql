SELECT m.order_year, m.order_month, m.net_sales_amount,
    a.net_sales_amount AS previous_month_net_sales, b.net_sales_amount AS previous_year_net_sales,
    (m.net_sales_amount - a.net_sales_amount)::DOUBLE / nullif(a.net_sales_amount, 0)::DOUBLE AS month_over_month,
    (m.net_sales_amount - b.net_sales_amount)::DOUBLE / nullif(b.net_sales_amount, 0)::DOUBLE AS year_over_year
FROM report_monthly_trend m
LEFT JOIN report_monthly_trend a ON a.order_month_start_date = m.order_month_start_date - INTERVAL 1 MONTH
LEFT JOIN report_monthly_trend b ON b.order_month_start_date = m.order_month_start_date - INTERVAL 1 YEAR
