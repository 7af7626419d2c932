SELECT
    place, country_id, country_name, consumption_m_bags, per_capita_kg, cagr_5y_pct,
    size_score, growth_score, composite_score, supply_position
FROM ranked_markets
WHERE place <= 3
