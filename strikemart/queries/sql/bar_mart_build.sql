SELECT * FROM bar_regime
