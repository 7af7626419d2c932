SELECT
    s.country_id, s.year, s.size_score, s.growth_score, s.composite_score, s.market_rank,
    p.market_rank AS previous_rank,
    p.market_rank - s.market_rank AS places_gained
FROM yearly_scores s
LEFT JOIN yearly_scores p ON p.country_id = s.country_id AND p.year = s.year - 1
