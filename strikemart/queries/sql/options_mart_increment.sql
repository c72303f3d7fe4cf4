SELECT * FROM twice_loaded_dashboard
