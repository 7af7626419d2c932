WITH kept AS (
    SELECT *, attribute_description AS attribute, coalesce(value * 1000 * 60, 0) AS kg
    FROM coffee_cells
    WHERE usda_code IS NOT NULL AND year IS NOT NULL
), surplus AS (
    SELECT * FROM kept EXCEPT ALL SELECT DISTINCT * FROM kept
)
SELECT *
FROM (SELECT usda_code, attribute, count(*) AS all_rows, sum(kg) AS all_kg FROM kept GROUP BY ALL)
JOIN (SELECT usda_code, attribute, count(*) AS surplus_rows, sum(kg) AS surplus_kg FROM surplus GROUP BY ALL)
    USING (usda_code, attribute)
