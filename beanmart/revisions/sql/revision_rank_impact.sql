SELECT
    country_id,
    b.market_rank AS rank_before,
    a.market_rank AS rank_after,
    b.composite_score AS score_before,
    a.composite_score AS score_after,
    b.market_rank - a.market_rank AS places_gained
FROM market_score b
FULL JOIN revised_market_score a USING (country_id)
