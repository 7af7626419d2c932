SELECT place AS position, market_rank, country_id, country_name AS market, consumption_m_bags, supply_position AS supply
FROM ranked_markets
WHERE place <= 15
