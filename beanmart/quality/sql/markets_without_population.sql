SELECT
    country_id, country_name,
    count(*) AS lost_years,
    min(year) AS first_lost_year,
    max(year) AS last_lost_year,
    sum(domestic_consumption_kg) AS lost_kg,
    country_id NOT IN (SELECT p.country_id FROM fact_population p) AS never_covered
FROM fact_coffee
ANTI JOIN fact_population USING (country_id, year)
JOIN dim_country USING (country_id)
WHERE domestic_consumption_kg IS NOT NULL AND year IN (SELECT p.year FROM fact_population p)
GROUP BY country_id, country_name
