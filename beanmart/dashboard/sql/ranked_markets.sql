-- The scored markets, numbered in the order in which the dashboard shows them.
SELECT
    *,
    CAST(row_number() OVER (ORDER BY market_rank, country_id) AS INTEGER) AS place,
    domestic_consumption_kg / 60 / 1e6 AS consumption_m_bags
FROM market_score
