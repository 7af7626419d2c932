-- The markets of every year, scored among themselves. The blend is (3 * smaller + 2 * slower) / (5 * others).
SELECT
    *,
    smaller / others AS size_score,
    slower / others AS growth_score,
    CAST((4000 * (3 * smaller + 2 * slower) + others) // (2 * others) * 0.0001 AS DECIMAL(18, 4)) AS composite_score,
    if(production_kg - coalesce(imports_kg, 0) >= 0, 'Net producer', 'Net importer') AS supply_position,
    CAST(dense_rank() OVER (PARTITION BY year ORDER BY 3 * smaller + 2 * slower DESC) AS INTEGER) AS market_rank
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY year ORDER BY kg) - 1 AS smaller,
        rank() OVER (PARTITION BY year ORDER BY coalesce(cagr_5y_pct, -999)) - 1 AS slower,
        greatest(count(*) OVER (PARTITION BY year) - 1, 1) AS others
    FROM growth_rates
    WHERE kg > 0 AND population > 0
)
