SELECT * FROM strike_gex
