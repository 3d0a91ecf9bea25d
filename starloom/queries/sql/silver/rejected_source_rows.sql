SELECT table_name, record_no, extracted_at,
    array_to_string(list_sort([rule.key FOR rule IN map_entries(verdicts) IF rule.value IS NOT TRUE]), ',') AS failed_rules
FROM row_verdicts
WHERE failed_rules <> ''
