SELECT iso3 AS country_id, *
FROM stage_country_codes
