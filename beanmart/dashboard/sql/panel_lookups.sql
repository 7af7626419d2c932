SELECT lookup, country_id, year, country_name, domestic_consumption_kg, production_kg, imports_kg, exports_kg,
    population, per_capita_kg, is_latest_year
FROM consumption_per_capita, (VALUES ('latest'), ('country')) AS lookups (lookup)
WHERE if(lookup = 'latest', is_latest_year, country_id IN (SELECT country_id FROM recommended_markets))
