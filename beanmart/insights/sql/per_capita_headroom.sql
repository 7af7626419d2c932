SELECT
    country_id, country_name, population, per_capita_kg, world_per_capita_kg,
    CASE WHEN world_per_capita_kg IS NOT NULL
         THEN greatest(world_per_capita_kg * population - domestic_consumption_kg, 0) END AS headroom_kg,
    1 + headroom_kg / domestic_consumption_kg AS potential_multiple
FROM market_score
JOIN global_trend USING (year)
