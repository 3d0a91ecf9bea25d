WITH expected AS (
    SELECT sales_order_id, sales_order_detail_id, line_total, unit_price_discount,
        unit_price::DECIMAL(29, 4) * order_quantity AS gross
    FROM latest_order_lines
    WHERE sales_order_id IN (SELECT sales_order_id FROM silver_sales_order_header WHERE online_order_flag)
)
SELECT count(*) AS compared_rows, sum(line_total) AS expected_sales_amount,
    max(abs(sales_amount - line_total))::DECIMAL(38, 4) AS max_sales_amount_delta,
    max(abs(sales_amount_before_discount - gross))::DECIMAL(38, 4) AS max_before_discount_delta,
    max(abs(discount_amount - round(gross * unit_price_discount, 6))) AS max_discount_delta,
    coalesce(greatest(max_sales_amount_delta, max_before_discount_delta, max_discount_delta), 0) = 0 AS passed
FROM expected
JOIN fact_internet_sales USING (sales_order_id, sales_order_detail_id)
