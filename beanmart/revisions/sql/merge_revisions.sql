SELECT
    usda_code, year, attribute,
    coalesce(value_kg, stored_kg) AS value_kg,
    revision_id,
    CASE WHEN revision_id IS NULL THEN 'original' WHEN reports > 0 THEN 'updated' ELSE 'inserted' END AS origin
FROM (SELECT usda_code, year, attribute, sum(value_kg) AS stored_kg, count(*) AS reports FROM stage_coffee GROUP BY ALL)
FULL JOIN winning_revisions USING (usda_code, year, attribute)
