SELECT iso2, iso3, onu_code, country_name, lat, lon
FROM country_rows
WHERE iso3 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY line_no) = 1
