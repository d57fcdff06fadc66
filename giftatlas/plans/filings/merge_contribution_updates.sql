SELECT * EXCLUDE (from_update) FROM updated_contributions
