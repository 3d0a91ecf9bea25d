SELECT * EXCLUDE (verdicts)
FROM judged_person_state_province
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
