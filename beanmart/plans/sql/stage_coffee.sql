SELECT usda_code, usda_name, year, attribute_description AS attribute, value, value * 1000 * 60 AS value_kg
FROM coffee_cells
WHERE usda_code IS NOT NULL AND year IS NOT NULL
