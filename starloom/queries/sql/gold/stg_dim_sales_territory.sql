SELECT * EXCLUDE (taken_at)
FROM sales_territory_snapshots
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
