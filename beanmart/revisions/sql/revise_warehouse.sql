-- using stage_coffee = merge_revisions
SELECT * FROM warehouse_full_run
