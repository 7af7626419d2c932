SELECT 'ranking' AS report, row_number() OVER (ORDER BY market_rank, country_id) AS position, country_id, year,
    domestic_consumption_kg AS consumption_kg, market_rank
FROM market_score
UNION ALL
SELECT 'trend', row_number() OVER (ORDER BY year), NULL, year, world_consumption_kg, NULL
FROM global_trend
UNION ALL
SELECT 'history', row_number() OVER (ORDER BY country_id, year), country_id, year, domestic_consumption_kg, NULL
FROM consumption_per_capita
