SELECT
    country_id, country_name,
    CAST(dense_rank() OVER (ORDER BY domestic_consumption_kg DESC) AS INTEGER) AS size_rank,
    market_rank,
    CASE sign(cagr_5y_pct) WHEN 1 THEN 'growing' WHEN 0 THEN 'flat' WHEN -1 THEN 'shrinking' ELSE 'unknown' END
        AS direction
FROM market_score
