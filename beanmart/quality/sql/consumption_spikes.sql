WITH figures AS (
    SELECT country_id, year, domestic_consumption_kg AS kg FROM fact_coffee
)
SELECT
    f.country_id, f.year, p.kg AS previous_kg, f.kg, n.kg AS next_kg,
    if(f.kg > p.kg, 'spike', 'dip') AS direction
FROM figures f
JOIN figures p ON p.country_id = f.country_id AND p.year = CAST(f.year AS BIGINT) - 1
JOIN figures n ON n.country_id = f.country_id AND n.year = CAST(f.year AS BIGINT) + 1
WHERE p.kg > 0 AND n.kg > 0 AND (f.kg >= 1.5 * greatest(p.kg, n.kg) OR 1.5 * f.kg <= least(p.kg, n.kg))
