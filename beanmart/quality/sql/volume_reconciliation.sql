WITH staged AS (
    SELECT
        year, attribute,
        coalesce(value_kg, 0) AS kg,
        (SELECT count(*) FROM resolved_listings l WHERE l.usda_code = c.usda_code) AS counted,
        (SELECT count(*) FROM resolved_listings l JOIN fact_population p USING (country_id)
         WHERE l.usda_code = c.usda_code AND p.year = c.year) AS in_panel
    FROM stage_coffee c
)
SELECT
    year, attribute,
    sum(kg) AS staged_kg,
    sum(if(counted = 0, kg, 0)) AS unmatched_kg,
    sum(kg * greatest(counted - 1, 0)) AS extra_kg,
    sum(kg * (counted - in_panel)) AS no_population_kg,
    sum(kg * in_panel) AS panel_kg
FROM staged
GROUP BY ALL
