-- The thirteen tables, the step of the model that builds each, and its number of rows.
SELECT * FROM (VALUES
    ('staging.coffee', NULL, (SELECT count(*) FROM stage_coffee)),
    ('staging.population', NULL, (SELECT count(*) FROM stage_population)),
    ('staging.country_codes', NULL, (SELECT count(*) FROM stage_country_codes)),
    ('staging.coffee_crosswalk', NULL, (SELECT count(*) FROM stage_crosswalk)),
    ('core.dim_country', 1, (SELECT count(*) FROM dim_country)),
    ('core.fact_coffee', 2, (SELECT count(*) FROM fact_coffee)),
    ('core.fact_population', 3, (SELECT count(*) FROM fact_population)),
    ('analytics.consumption_per_capita', 4, (SELECT count(*) FROM consumption_per_capita)),
    ('analytics.global_trend', 5, (SELECT count(*) FROM global_trend)),
    ('analytics.market_growth', 5, (SELECT count(*) FROM market_growth)),
    ('analytics.market_score', 6, (SELECT count(*) FROM market_score)),
    ('analytics.unmatched_codes', 7, (SELECT count(*) FROM unmatched_codes)),
    ('analytics.validation_report', 7, 12)
) AS sizes (table_name, step_no, row_count)
