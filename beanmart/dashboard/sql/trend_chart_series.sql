SELECT 'Consumption (kg)' AS series, year, world_consumption_kg AS value FROM global_trend
UNION ALL
SELECT 'YoY %', year, yoy_pct FROM global_trend WHERE yoy_pct IS NOT NULL
