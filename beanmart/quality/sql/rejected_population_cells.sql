SELECT country_code, year, cell, if(population IS NULL, 'unreadable', 'not positive') AS reason
FROM population_cells
WHERE population IS NULL OR population <= 0
