SELECT
    country_id, year,
    count(*) AS codes,
    sum(kg) AS total_kg,
    first(usda_code ORDER BY kg DESC, usda_code) AS main_code,
    max(kg) AS main_kg
FROM (
    SELECT country_id, year, usda_code, sum(value_kg) AS kg
    FROM stage_coffee
    JOIN (SELECT DISTINCT * FROM resolved_listings) USING (usda_code)
    WHERE attribute = 'Domestic Consumption' AND value_kg IS NOT NULL
    GROUP BY ALL
)
GROUP BY country_id, year
HAVING count(*) > 1
