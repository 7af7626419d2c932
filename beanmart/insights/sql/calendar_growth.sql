SELECT
    country_id, year,
    100 * (kg - past[year - 1]) / nullif(past[year - 1], 0) AS yoy_pct,
    CASE WHEN kg / nullif(past[year - 5], 0) >= 0 THEN 100 * (pow(kg / past[year - 5], 0.2) - 1) END AS cagr_5y_pct,
    CASE WHEN kg / nullif(past[year - 10], 0) >= 0 THEN 100 * (pow(kg / past[year - 10], 0.1) - 1) END AS cagr_10y_pct,
    year - list_sort(map_keys(past))[-6] AS standard_span_years
FROM reported_years
JOIN (SELECT country_id, map_from_entries(list((year, kg))) AS past FROM reported_years GROUP BY ALL) USING (country_id)
WHERE is_latest_year
