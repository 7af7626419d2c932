SELECT
    year,
    count(kg + kg_before) AS paired_countries,
    count(*) FILTER (kg_before IS NULL) AS entered_countries,
    count(*) FILTER (kg IS NULL) AS left_countries,
    sum(kg) FILTER (kg_before IS NOT NULL) AS current_kg,
    sum(kg_before) FILTER (kg IS NOT NULL) AS previous_kg,
    100 * (current_kg - previous_kg) / nullif(previous_kg, 0) AS like_for_like_pct
FROM (SELECT country_id, year, kg FROM reported_years)
FULL JOIN (SELECT country_id, year + 1 AS year, kg AS kg_before FROM reported_years) USING (country_id, year)
GROUP BY year
HAVING count(kg) > 0
