SELECT
    CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position,
    code,
    count(*) OVER () AS total_codes,
    count(*) OVER () > 25 AS has_more
FROM unknown_population_codes
QUALIFY position <= 25
