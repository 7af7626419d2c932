SELECT iso3, country_name_src, year, population
FROM population_cells
WHERE population IS NOT NULL
