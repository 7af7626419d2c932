SELECT
    size_weight_pct,
    CAST(row_number() OVER (PARTITION BY size_weight_pct ORDER BY points DESC, country_id) AS INTEGER) AS place,
    country_id,
    size_weight_pct / 100 * size_score + (1 - size_weight_pct / 100) * growth_score AS blend,
    market_rank AS standard_rank
FROM (
    SELECT *, size_weight_pct * smaller + (100 - size_weight_pct) * slower AS points
    FROM (SELECT *, CAST(unnest(range(0, 101, 10)) AS INTEGER) AS size_weight_pct FROM yearly_scores)
    WHERE is_latest_year
)
QUALIFY place <= 3
