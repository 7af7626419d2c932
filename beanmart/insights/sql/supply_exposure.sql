SELECT
    s.year, s.supply_position,
    count(*) AS markets,
    sum(s.kg) AS consumption_kg,
    100 * sum(s.kg) / sum(sum(s.kg)) OVER (PARTITION BY s.year) AS share_pct,
    count(*) FILTER (p.supply_position <> s.supply_position) AS switched_in
FROM yearly_scores s
LEFT JOIN yearly_scores p ON p.country_id = s.country_id AND p.year = s.year - 1
GROUP BY s.year, s.supply_position
