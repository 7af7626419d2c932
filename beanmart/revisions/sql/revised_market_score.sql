-- using stage_coffee = merge_revisions
SELECT * FROM market_score
