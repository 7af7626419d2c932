WITH figures AS (
    SELECT country_id, year, domestic_consumption_kg AS kg FROM fact_coffee WHERE domestic_consumption_kg IS NOT NULL
), latest AS (
    SELECT max(year) AS year FROM reported_years
)
SELECT
    country_id, country_name,
    CASE WHEN country_id NOT IN (SELECT l.country_id FROM resolved_listings l) THEN 'no source code'
         WHEN last_year IS NULL THEN 'no consumption'
         WHEN country_id NOT IN (SELECT p.country_id FROM fact_population p JOIN latest USING (year))
         THEN 'no population'
         WHEN country_id NOT IN (SELECT f.country_id FROM figures f JOIN latest USING (year))
         THEN 'no figure for the year'
         ELSE 'not positive' END AS reason,
    last_year, last_kg
FROM dim_country
ANTI JOIN market_score USING (country_id)
LEFT JOIN (SELECT country_id, max(year) AS last_year, arg_max(kg, year) AS last_kg FROM figures GROUP BY ALL)
    USING (country_id)
