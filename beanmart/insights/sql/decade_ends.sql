-- Per country, its figures in the latest year and ten years before it.
SELECT
    country_id,
    base.kg AS base_kg,
    latest.kg AS latest_kg,
    base.population AS base_population,
    latest.population AS latest_population
FROM (SELECT * FROM reported_years WHERE year = (SELECT max(year) - 10 FROM reported_years)) base
FULL JOIN (SELECT * FROM reported_years WHERE is_latest_year) latest USING (country_id)
