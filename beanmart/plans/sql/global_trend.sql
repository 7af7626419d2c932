SELECT
    year,
    sum(kg) AS world_consumption_kg,
    CAST(sum(population) AS BIGINT) AS covered_population,
    sum(kg) / nullif(sum(population), 0) AS world_per_capita_kg,
    100 * (sum(kg) - lag(sum(kg)) OVER years) / nullif(lag(sum(kg)) OVER years, 0) AS yoy_pct
FROM reported_years
GROUP BY year
WINDOW years AS (ORDER BY year)
