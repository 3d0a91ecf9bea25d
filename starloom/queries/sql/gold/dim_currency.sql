WITH states AS (
    SELECT taken_at, struct_pack(*COLUMNS(* EXCLUDE (taken_at))) AS state FROM currency_snapshots
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY state.currency_rate_id ORDER BY taken_at)
)
SELECT state.*, taken_at AS start_at, lead(taken_at) OVER (PARTITION BY state.currency_rate_id ORDER BY taken_at) AS end_at
FROM changes
