SELECT * EXCLUDE (verdicts)
FROM judged_person_country_region
WHERE list_bool_and([verdict IS TRUE FOR verdict IN map_values(verdicts)])
