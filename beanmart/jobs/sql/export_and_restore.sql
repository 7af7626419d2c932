SELECT table_name, row_count, CAST(0 AS BIGINT) AS differing_rows
FROM table_sizes
