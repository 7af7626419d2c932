WITH targets AS (
    SELECT
        usda_code,
        (SELECT nullif(iso3, '') FROM crosswalk_rows x WHERE x.usda_code = c.usda_code ORDER BY line_no DESC LIMIT 1)
            AS target
    FROM (SELECT DISTINCT usda_code FROM stage_coffee) c
)
SELECT 'coffee_no_iso3' AS list_name, usda_code AS code FROM targets WHERE target IS NULL
UNION
SELECT 'coffee_iso3_not_in_dim', target FROM targets ANTI JOIN dim_country ON target = iso3 WHERE target IS NOT NULL
UNION
SELECT 'population_not_in_dim', code FROM unknown_population_codes
