SELECT *
FROM (
    SELECT
        country_id, country_name, year,
        unnest(['Consumption', 'Production', 'Imports']) AS metric,
        unnest([domestic_consumption_kg, production_kg, imports_kg]) AS kg
    FROM consumption_per_capita
)
WHERE country_name IS NOT NULL AND kg IS NOT NULL
