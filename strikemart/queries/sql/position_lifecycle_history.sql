WITH days AS (
    SELECT *,
           spot::VARCHAR::DECIMAL(30, 15) * 20 >= warrant_strike::VARCHAR::DECIMAL(30, 15) * 21
               AS safely_in
    FROM position_monitor
),
so_far AS (
    SELECT d.position_id, d.ticker, d.pull_date, d.spot, d.warrant_strike, d.warrant_expiry, d.dte,
           d.intrinsic_total, d.moneyness, d.theta_regime,
           min(w.pull_date) AS first_observed_date,
           min(w.pull_date) FILTER (w.spot >= w.warrant_strike) AS first_atm_date,
           min(w.pull_date) FILTER (w.safely_in) AS first_itm_date,
           arg_min(w.pull_date, (-w.spot, w.pull_date)) AS peak_spot_date,
           max(w.spot) AS peak_spot,
           arg_min(w.pull_date, (w.spot, w.pull_date)) AS trough_spot_date,
           min(w.spot) AS trough_spot,
           count(*) AS total_observations
    FROM days d JOIN days w ON w.position_id = d.position_id AND w.pull_date <= d.pull_date
    GROUP BY ALL
),
shares AS (
    SELECT *, 100 * dte / nullif(warrant_expiry - first_observed_date, 0) AS time_left FROM so_far
)
SELECT * EXCLUDE (time_left),
       spot - trough_spot AS recovery_from_trough,
       peak_spot - spot AS drawdown_from_peak,
       round(100 * recovery_from_trough / nullif(peak_spot - trough_spot, 0) + 1e-9, 1)
           AS range_position_pct,
       round(time_left + sign(time_left) * 1e-9, 1) AS time_remaining_pct
FROM shares
