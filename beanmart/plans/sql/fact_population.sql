SELECT iso3 AS country_id, year, population
FROM stage_population
WHERE iso3 IN (SELECT country_id FROM dim_country)
