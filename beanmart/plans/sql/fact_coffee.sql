SELECT
    country_id,
    year,
    sum(CASE attribute WHEN 'Domestic Consumption' THEN value_kg END) AS domestic_consumption_kg,
    sum(CASE attribute WHEN 'Production' THEN value_kg END) AS production_kg,
    sum(CASE attribute WHEN 'Imports' THEN value_kg END) AS imports_kg,
    sum(CASE attribute WHEN 'Exports' THEN value_kg END) AS exports_kg
FROM stage_coffee
JOIN resolved_listings USING (usda_code)
GROUP BY ALL
