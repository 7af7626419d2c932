SELECT iso3 AS code FROM stage_population WHERE iso3 IS NOT NULL
EXCEPT
SELECT country_id FROM dim_country
