-- using coffee_reports = revision_feed
SELECT * FROM coffee_cells
