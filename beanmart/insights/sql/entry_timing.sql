SELECT
    latest.year AS latest_year,
    latest.year - 10 AS base_year,
    latest.world_consumption_kg / 60 / 1e6 AS latest_m_bags,
    base.world_consumption_kg / 60 / 1e6 AS base_m_bags,
    100 * (latest_m_bags - base_m_bags) / nullif(base_m_bags, 0) AS change_pct,
    latest.yoy_pct,
    earlier.yoy_pct AS previous_yoy_pct,
    latest.yoy_pct > earlier.yoy_pct AS accelerating
FROM global_trend latest
LEFT JOIN global_trend base ON base.year = latest.year - 10
LEFT JOIN global_trend earlier ON earlier.year < latest.year
ORDER BY latest.year DESC, earlier.year DESC
LIMIT 1
