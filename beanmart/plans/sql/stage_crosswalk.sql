SELECT usda_code, usda_name, iso3, note
FROM crosswalk_rows
