SELECT
    country_id, country_name, iso2, iso3, lat, lon, year,
    domestic_consumption_kg, production_kg, imports_kg, exports_kg, population,
    if(population > 0, domestic_consumption_kg / population, NULL) AS per_capita_kg,
    year = max(if(domestic_consumption_kg IS NULL, NULL, year)) OVER () AS is_latest_year
FROM fact_coffee
JOIN fact_population USING (country_id, year)
JOIN dim_country USING (country_id)
