WITH results (check_name, check_no, passed) AS (
    SELECT 'check_gold_uniqueness', 1, passed FROM check_gold_uniqueness
    UNION ALL
    SELECT 'check_version_overlap', 2, passed FROM check_version_overlap
    UNION ALL
    SELECT 'check_fact_resolution', 3, passed FROM check_fact_resolution
    UNION ALL
    SELECT 'check_fact_measures', 4, passed FROM check_fact_measures
    UNION ALL
    SELECT 'check_fact_row_count', 5, passed FROM check_fact_row_count
    UNION ALL
    SELECT 'check_order_line_mart', 6, passed FROM check_order_line_mart
    UNION ALL
    SELECT 'check_mart_totals', 7, passed FROM check_mart_totals
    UNION ALL
    SELECT 'check_mart_rates', 8, passed FROM check_mart_rates
    UNION ALL
    SELECT 'check_display_fields', 9, passed FROM check_display_fields
)
SELECT check_name, check_no, count(*) AS result_rows, count(*) FILTER (NOT passed) AS failed_rows, bool_and(passed) AS passed
FROM results
GROUP BY check_name, check_no
