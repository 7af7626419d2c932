SELECT
    year, attribute,
    count(*) - count(first_kg) AS added_figures,
    count(first_kg) AS replaced_figures,
    sum(value_kg - first_kg) AS net_change_kg,
    sum(abs(value_kg - first_kg)) AS gross_change_kg,
    100 * gross_change_kg / nullif(sum(abs(first_kg)), 0) AS gross_change_pct
FROM winning_revisions
LEFT JOIN (SELECT usda_code, year, attribute, sum(coalesce(value_kg, 0)) AS first_kg FROM stage_coffee GROUP BY ALL)
    USING (usda_code, year, attribute)
GROUP BY year, attribute
