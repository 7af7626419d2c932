-- Every reported year with its growth over 1, 5 and 10 earlier figures.
SELECT
    * EXCLUDE (past),
    100 * (kg - past[-2]) / nullif(past[-2], 0) AS yoy_pct,
    CASE WHEN past[-6] <> 0 AND kg / past[-6] >= 0 THEN 100 * (pow(kg / past[-6], 0.2) - 1) END AS cagr_5y_pct,
    CASE WHEN past[-11] <> 0 AND kg / past[-11] >= 0 THEN 100 * (pow(kg / past[-11], 0.1) - 1) END AS cagr_10y_pct
FROM (
    SELECT *, list(kg) OVER (PARTITION BY country_id ORDER BY year) AS past
    FROM reported_years
)
