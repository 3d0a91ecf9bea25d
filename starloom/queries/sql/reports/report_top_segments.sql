SELECT
    row_number() OVER (
        ORDER BY net_sales_amount DESC,
            yearly_income, education, occupation, gender, marital_status, home_owner_flag, commute_distance
    )::INTEGER AS place,
    * EXCLUDE (order_line_count)
FROM bi_customer_segments
QUALIFY place <= 50
