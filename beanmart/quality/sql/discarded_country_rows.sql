SELECT
    line_no,
    iso3,
    'repeated' AS reason,
    first(line_no) OVER same_code AS kept_line_no,
    details IS DISTINCT FROM first(details) OVER same_code AS differs
FROM (SELECT *, struct_pack(iso2, onu_code, country_name, lat, lon) AS details FROM country_rows)
WHERE iso3 IS NOT NULL
WINDOW same_code AS (PARTITION BY iso3 ORDER BY line_no)
QUALIFY line_no > kept_line_no
UNION ALL
SELECT line_no, NULL, 'no iso3', NULL, NULL FROM country_rows WHERE iso3 IS NULL
