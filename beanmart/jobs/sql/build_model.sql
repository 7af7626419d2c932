SELECT table_name, step_no, row_count
FROM table_sizes
WHERE step_no IS NOT NULL
