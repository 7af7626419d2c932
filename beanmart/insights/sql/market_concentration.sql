SELECT
    country_id,
    row_number() OVER largest_first AS position,
    domestic_consumption_kg,
    100 * kg / sum(kg) OVER () AS share_pct,
    100 * sum(kg) OVER largest_first / sum(kg) OVER () AS cumulative_share_pct
FROM reported_years
WHERE is_latest_year AND kg > 0 AND population > 0
WINDOW largest_first AS (ORDER BY kg DESC, country_id)
