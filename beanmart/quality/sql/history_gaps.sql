SELECT
    a.country_id,
    a.year + 1 AS gap_start,
    b.year - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_years,
    a.kg AS before_kg,
    b.kg AS after_kg
FROM reported_years a
ASOF JOIN reported_years b ON b.country_id = a.country_id AND a.year < b.year
WHERE b.year > a.year + 1
