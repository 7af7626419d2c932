SELECT
    country_id, year,
    coalesce(imports_kg, 0) - coalesce(exports_kg, 0) AS net_imports_kg,
    coalesce(production_kg, 0) + net_imports_kg - coalesce(domestic_consumption_kg, 0) AS surplus_kg,
    sum(surplus_kg) OVER (PARTITION BY country_id ORDER BY year) AS running_surplus_kg,
    CASE WHEN domestic_consumption_kg > 0 THEN production_kg / domestic_consumption_kg END AS self_sufficiency,
    domestic_consumption_kg + production_kg + imports_kg + exports_kg IS NOT NULL AS complete
FROM fact_coffee
