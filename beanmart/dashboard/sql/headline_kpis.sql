SELECT
    t.year AS latest_year,
    t.world_consumption_kg / 60 / 1e6 AS world_m_bags,
    t.yoy_pct AS world_yoy_pct,
    m.country_id AS top_country_id,
    m.country_name AS top_market
FROM global_trend t
LEFT JOIN ranked_markets m ON m.place = 1
WHERE t.year = (SELECT max(year) FROM global_trend)
