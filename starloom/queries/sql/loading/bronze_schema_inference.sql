WITH fields AS (
    SELECT source_table, column_name, json_type(line -> column_name) AS kind
    FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM source_lines)
)
SELECT source_table, column_name,
    CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(*) AS value_count
FROM fields
WHERE kind <> 'NULL' AND column_name NOT IN ('extracted_at', 'record_no', 'source_table')
GROUP BY source_table, column_name
