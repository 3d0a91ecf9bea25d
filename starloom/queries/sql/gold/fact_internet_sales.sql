SELECT * EXCLUDE (taken_at, versions)
FROM fact_snapshots
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
