-- The panel rows that have a consumption, called kg.
SELECT *, domestic_consumption_kg AS kg
FROM consumption_per_capita
WHERE domestic_consumption_kg IS NOT NULL
