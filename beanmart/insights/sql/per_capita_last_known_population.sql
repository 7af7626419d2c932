SELECT
    c.country_id, c.year, domestic_consumption_kg,
    p.year AS population_year,
    population,
    domestic_consumption_kg / population AS per_capita_kg
FROM fact_coffee c
LEFT JOIN fact_population p ON p.country_id = c.country_id AND p.year <= c.year AND population > 0
WHERE domestic_consumption_kg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.country_id, c.year ORDER BY p.year DESC) = 1
