SELECT * EXCLUDE (taken_at)
FROM customer_snapshots
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
