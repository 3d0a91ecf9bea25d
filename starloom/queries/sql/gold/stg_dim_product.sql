SELECT * EXCLUDE (taken_at)
FROM product_snapshots
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
