-- Per source code, its rows and its consumption over all years.
SELECT usda_code, count(*) AS coffee_rows, sum(if(attribute = 'Domestic Consumption', value_kg, NULL)) AS consumption_kg
FROM stage_coffee
GROUP BY ALL
