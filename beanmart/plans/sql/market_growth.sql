SELECT country_id, country_name, year, domestic_consumption_kg, per_capita_kg, yoy_pct, cagr_5y_pct, cagr_10y_pct
FROM growth_rates
WHERE is_latest_year
