SELECT
    country_id, year, domestic_consumption_kg,
    percent_rank() OVER (ORDER BY kg) AS percentile,
    dense_rank() OVER (ORDER BY kg DESC) AS volume_rank
FROM reported_years
