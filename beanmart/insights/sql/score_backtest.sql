SELECT
    s.year,
    CAST(least(floor(10 * composite_score), 9) AS INTEGER) AS band,
    count(*) AS markets,
    count(later.kg) AS followed,
    sum(s.kg) FILTER (later.kg IS NOT NULL) AS start_kg,
    sum(later.kg) AS end_kg,
    100 * (end_kg - start_kg) / start_kg AS growth_pct
FROM yearly_scores s
LEFT JOIN reported_years later ON later.country_id = s.country_id AND later.year = s.year + 5
GROUP BY s.year, band
