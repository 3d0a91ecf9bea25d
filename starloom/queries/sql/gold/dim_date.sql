WITH used AS (
    SELECT unnest([order_date, due_date, ship_date])::DATE AS used_day FROM silver_sales_order_header
),
calendar AS (
    SELECT unnest(generate_series(min(used_day) - 365, max(used_day) + 365, INTERVAL 1 DAY))::DATE AS date FROM used
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month, monthname(date) AS month_name,
    day(date)::INTEGER AS day, dayofweek(date)::INTEGER + 1 AS day_of_week, week(date)::INTEGER AS week_of_year
FROM calendar
