SELECT * EXCLUDE (verdicts)
FROM judged_person_email_address
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
