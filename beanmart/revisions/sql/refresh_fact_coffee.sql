SELECT r.*, f.country_id IS NULL AS is_new
FROM revised_fact_coffee r
LEFT JOIN fact_coffee f ON f.country_id = r.country_id AND f.year = r.year
WHERE EXISTS (
    SELECT 1
    FROM winning_revisions w
    JOIN resolved_listings l USING (usda_code)
    WHERE l.country_id = r.country_id AND w.year = r.year
)
