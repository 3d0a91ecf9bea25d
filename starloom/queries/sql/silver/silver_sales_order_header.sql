SELECT * EXCLUDE (verdicts)
FROM judged_sales_order_header
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
