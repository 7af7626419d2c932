SELECT
    unnest(['Total consumption', 'Per-capita consumption']) AS metric,
    iso3, country_name, year,
    unnest([domestic_consumption_kg, per_capita_kg]) AS value
FROM consumption_per_capita
WHERE is_latest_year
