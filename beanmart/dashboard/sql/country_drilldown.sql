SELECT *
FROM all_country_drilldowns
WHERE country_name IN (SELECT country_name FROM country_options WHERE is_default)
