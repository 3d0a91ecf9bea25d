SELECT * EXCLUDE (verdicts)
FROM judged_sales_special_offer
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
