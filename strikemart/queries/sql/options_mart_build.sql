SELECT * FROM loaded_dashboard
