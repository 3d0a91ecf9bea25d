WITH rules AS (
    SELECT 'valid_fact_' || unnest([
        'sales_order_id', 'sales_order_detail_id',
        'product_key', 'customer_key', 'promotion_key', 'currency_key', 'sales_territory_key',
        'order_date_key', 'due_date_key', 'order_quantity', 'unit_price',
        'sales_amount', 'sales_amount_before_discount', 'discount_amount', 'modified_at'
    ]) AS rule_name
),
failures AS (
    SELECT sales_order_id, unnest(string_split(failed_rules, ',')) AS rule_name FROM rejected_fact_lines
)
SELECT rule_name, count(sales_order_id) AS failed_rows,
    (SELECT count(*) FROM fact_internet_sales) + (SELECT count(*) FROM rejected_fact_lines) - failed_rows AS passed_rows
FROM rules LEFT JOIN failures USING (rule_name)
GROUP BY rule_name
