SELECT position_id, ticker, pull_date, spot, moneyness, first_observed_date, first_atm_date,
       first_itm_date, peak_spot, peak_spot_date, trough_spot, trough_spot_date, total_observations
FROM position_lifecycle
