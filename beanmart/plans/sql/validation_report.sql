SELECT table_name || ' rows' AS check_name, CAST(row_count AS VARCHAR) AS value
FROM table_sizes
WHERE coalesce(step_no, 0) NOT IN (5, 7)
UNION ALL
SELECT 'latest data year', CAST(max(year) AS VARCHAR) FROM reported_years
UNION ALL
SELECT 'unmatched ' || kind || ' codes', CAST(count(source) AS VARCHAR)
FROM (VALUES ('coffee'), ('population')) AS kinds (kind)
LEFT JOIN unmatched_codes ON source = kind
GROUP BY kind
