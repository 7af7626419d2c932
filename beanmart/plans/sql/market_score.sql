SELECT
    country_id, country_name, iso2, iso3, lat, lon, year, domestic_consumption_kg, population, per_capita_kg,
    production_kg, imports_kg, exports_kg, yoy_pct, cagr_5y_pct, cagr_10y_pct,
    size_score, growth_score, composite_score, supply_position, market_rank
FROM yearly_scores
WHERE is_latest_year
