SELECT DISTINCT ON (position_id) * FROM position_lifecycle_history ORDER BY pull_date DESC
