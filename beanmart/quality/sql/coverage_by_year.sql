SELECT
    year,
    count(*) FILTER (kind = 'coffee' AND counts) AS with_consumption,
    count(*) FILTER (kind = 'population') AS with_population,
    count(*) FILTER (kind = 'both') AS with_both,
    100 * with_both / nullif(with_consumption, 0) AS covered_pct,
    year IS NOT DISTINCT FROM (SELECT max(r.year) FROM reported_years r) AS is_reference_year
FROM (
    SELECT year, 'coffee' AS kind, domestic_consumption_kg IS NOT NULL AS counts FROM fact_coffee
    UNION ALL SELECT year, 'population', true FROM fact_population
    UNION ALL SELECT year, 'both', true FROM reported_years
)
GROUP BY year
