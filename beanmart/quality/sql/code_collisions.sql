SELECT DISTINCT
    l.usda_code,
    owner.country_id AS true_country_id,
    other.country_id AS mistaken_country_id,
    owner.country_name AS true_name,
    other.country_name AS mistaken_name,
    consumption_kg
FROM resolved_listings l
JOIN dim_country owner ON owner.country_id = l.country_id
JOIN dim_country other ON other.iso2 = l.usda_code AND other.country_id <> l.country_id
LEFT JOIN code_totals t ON t.usda_code = l.usda_code
WHERE l.usda_code <> ''
