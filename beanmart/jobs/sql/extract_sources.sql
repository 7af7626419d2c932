SELECT * FROM (VALUES
    ('coffee', (SELECT count(*) FROM coffee_reports), (SELECT count(*) FROM stage_coffee)),
    ('population', (SELECT count(*) FROM population_wide), (SELECT count(*) FROM stage_population)),
    ('country_codes', (SELECT count(*) FROM country_list), (SELECT count(*) FROM stage_country_codes)),
    ('crosswalk', (SELECT count(*) FROM code_crosswalk), (SELECT count(*) FROM stage_crosswalk))
) AS counts (dataset, rows_read, rows_written)
