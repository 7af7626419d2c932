SELECT 'coffee' AS source, usda_code AS code, usda_name AS source_name
FROM stage_coffee c
WHERE NOT EXISTS (SELECT 1 FROM stage_crosswalk x WHERE x.usda_code = c.usda_code)
   OR usda_code IN (SELECT usda_code FROM stage_crosswalk ANTI JOIN dim_country USING (iso3))
UNION
SELECT 'population', iso3, country_name_src
FROM stage_population
ANTI JOIN dim_country USING (iso3)
