SELECT * EXCLUDE (verdicts)
FROM judged_product
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
