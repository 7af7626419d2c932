SELECT country_id, year, domestic_consumption_kg, yoy_pct, cagr_5y_pct, cagr_10y_pct
FROM growth_rates
