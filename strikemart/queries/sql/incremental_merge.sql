SELECT * FROM chain_load
