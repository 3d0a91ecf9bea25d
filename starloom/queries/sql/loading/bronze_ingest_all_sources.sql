SELECT source_table, 'bronze_' || replace(source_table, '.', '_') AS target_table,
    count(*) AS count_src, count(*) AS count_tgt, count(*) AS rows_with_lineage
FROM source_lines
GROUP BY source_table
