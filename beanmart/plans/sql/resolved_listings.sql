-- One row per crosswalk entry that leads from a code to a country.
SELECT usda_code, country_id
FROM stage_crosswalk
JOIN dim_country USING (iso3)
WHERE usda_code IS NOT NULL
