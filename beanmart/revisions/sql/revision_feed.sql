SELECT * FROM coffee_revisions
