SELECT
    usda_code, listings, resolved_listings,
    coalesce(t.coffee_rows, 0) AS coffee_rows,
    coalesce(consumption_kg, 0) * greatest(resolved_listings - 1, 0) AS extra_consumption_kg,
    CASE WHEN targets + CAST(lacks_target AS INTEGER) > 1 THEN 'conflicting'
         WHEN listings > 1 THEN 'repeated'
         WHEN lacks_target THEN 'no target'
         WHEN resolved_listings = 0 THEN 'unknown target'
         ELSE if(t.coffee_rows IS NULL, 'unused', 'ok') END AS status
FROM (
    SELECT
        usda_code,
        count(*) AS listings,
        count(country_id) AS resolved_listings,
        count(DISTINCT iso3) AS targets,
        bool_or(iso3 IS NULL) AS lacks_target
    FROM stage_crosswalk
    LEFT JOIN dim_country USING (iso3)
    WHERE usda_code IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN code_totals t USING (usda_code)
