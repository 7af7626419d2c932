SELECT
    country_id, country_name, year, domestic_consumption_kg, per_capita_kg, cagr_5y_pct,
    composite_score, supply_position, market_rank
FROM market_score
