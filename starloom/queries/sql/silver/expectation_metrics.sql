SELECT table_name, rule.key AS rule_name,
    count(*) FILTER (rule.value) AS passed_rows,
    count(*) FILTER (rule.value IS NOT TRUE) AS failed_rows
FROM (SELECT table_name, unnest(map_entries(verdicts)) AS rule FROM row_verdicts)
GROUP BY ALL
