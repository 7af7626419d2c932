SELECT
    country_name,
    position,
    coalesce(country_name = (SELECT m.country_name FROM ranked_markets m WHERE place = 1), position = 1) AS is_default
FROM (
    SELECT DISTINCT country_name, dense_rank() OVER (ORDER BY country_name) AS position
    FROM consumption_per_capita
    WHERE country_name IS NOT NULL
)
