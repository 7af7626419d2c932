-- using stage_coffee = merge_revisions
SELECT * FROM fact_coffee
