-- The filled year cells of the wide population table.
SELECT country_code, country_name, CAST(substr(year_column, 2) AS INTEGER) AS year, cell
FROM population_wide
UNPIVOT (cell FOR year_column IN (COLUMNS('^y[0-9]+$')))
