"""Tests for the options mart summaries against hand-calculated results."""

from itertools import permutations

import pytest

from strikemart import schemas
from strikemart.operators.exposure import (
    compute_daily_totals,
    put_call_ratio,
    strike_gex,
)
from strikemart.operators.flow import flow_pressure, flow_summary
from strikemart.operators.max_pain import max_pain_by_expiry
from strikemart.operators.positions import (
    compute_contract_marks,
    position_lifecycle,
    position_mtm,
    compute_position_values,
)
from strikemart.operators.reports import top_flow_alerts
from strikemart.operators.snapshot import daily_snapshot
from strikemart.operators.trend import gex_flip_alert, gex_trend
from strikemart.operators.volatility import atm_iv, iv_percentile
from tests.builders import (
    timestamp_at,
    day,
    fact,
    make_facts_df,
    make_df,
    position,
    collect_tuples,
    values,
)


def make_snapshots_df(spark, column, values_by_day):
    rows = [
        {"pull_date": day(n), "ticker": "ABC", column: value}
        for n, value in values_by_day.items()
    ]
    return make_df(spark, schemas.DAILY_SNAPSHOT, rows)


def test_published_max_pain_double_counts_strike_with_both_calls_and_puts(spark):
    contracts = [(10, "C", 2), (20, "C", 2), (20, "P", 1), (30, "P", 2)]
    facts_df = make_facts_df(
        spark, *[fact(strike, side, open_interest=oi) for strike, side, oi in contracts]
    )
    max_pain = collect_tuples(
        max_pain_by_expiry(facts_df),
        "max_pain_strike total_pain plain_strike plain_pain",
    )
    assert max_pain == [(10, 5000, 20, 4000)]


def test_max_pain_is_exact_beyond_64_bits(spark):
    max_int32 = 2**31 - 1
    high_oi_rows = [
        fact(0.001, "C", open_interest=max_int32),
        fact(99999.999, "P", open_interest=max_int32),
    ] * 50
    facts_df = make_facts_df(
        spark, *high_oi_rows, fact(5.001, "P", open_interest=1), fact(5, "X")
    )
    assert values(max_pain_by_expiry(facts_df), "plain_strike") == [5.001]
    assert values(daily_snapshot(facts_df), "max_pain_strike") == [5.001]


def test_exposures_within_tolerance_of_zero_rank_by_strike(spark):
    exposures = {10: 0.0, 20: 5e-7, 30: -2.0, 40: 2.0}
    facts_df = make_facts_df(
        spark,
        *[fact(strike, gex_contribution=gex) for strike, gex in exposures.items()],
    )
    assert values(strike_gex(facts_df), "strike", by="gex_rank") == [30, 40, 10, 20]


def test_equal_exposures_tie_regardless_of_row_order(spark):
    orderings = permutations([("C", 0.1), ("P", -0.2), ("X", -0.3)])
    rows = [
        fact(strike, side, gex_contribution=gex)
        for strike, ordering in enumerate(orderings)
        for side, gex in ordering
    ]
    ranked_df = strike_gex(make_facts_df(spark, *rows).coalesce(1))
    assert len(set(values(ranked_df, "net_gex"))) == 1
    assert values(ranked_df, "strike", by="gex_rank") == list(range(6))


def test_daily_net_gex_is_bit_identical_regardless_of_row_order(spark):
    orderings = permutations([0.1, 0.2, -1e9, 1e9 + 0.3])
    rows = [
        fact(on=n, gex_contribution=gex)
        for n, ordering in enumerate(orderings)
        for gex in ordering
    ]
    (total,) = set(
        values(compute_daily_totals(make_facts_df(spark, *rows).coalesce(1)), "net_gex")
    )
    assert total == pytest.approx(0.6)


def test_top_gex_is_per_contract_but_top_oi_is_summed_across_expiries(spark):
    facts_df = make_facts_df(
        spark,
        fact(
            10,
            gex_contribution=3.0,
            open_interest=3,
            pull_ts_utc=timestamp_at(0, 22),
            spot=8.0,
        ),
        fact(20, gex_contribution=2.0, open_interest=2),
        fact(20, expiry=day(20), gex_contribution=2.0, open_interest=2),
    )
    row = daily_snapshot(facts_df).first()
    assert (row.spot, row.net_gex, row.top_gex_strike) == (8, 7, 10)
    assert (row.top_oi_strike_1, row.top_oi_strike_2, row.top_oi_strike_3) == (
        20,
        10,
        None,
    )
    assert (row.max_pain_strike, row.max_pain_convergence_pct) == (20, 150)


def test_put_call_ratio_with_a_missing_side(spark):
    facts_df = make_facts_df(spark, fact(side="C", on=0), fact(side="P", on=1))
    assert values(put_call_ratio(facts_df), "pc_ratio", by="pull_date") == [0, None]


def test_gex_trend_window_uses_calendar_days(spark):
    trend_df = gex_trend(
        make_snapshots_df(spark, "net_gex", {0: 10, 1: 20, 2: -5, 3: -8, 4: -2, 7: 4})
    )
    assert values(trend_df, "trailing_days", by="pull_date") == [1, 2, 3, 4, 5, 4]
    assert values(trend_df, "net_gex_avg_5d", by="pull_date")[-1] == -2.75
    assert values(gex_flip_alert(trend_df), "alert_type", by="pull_date") == [
        "REGIME_CHANGE",
        "GEX_FLIP_NEGATIVE",
        "NEGATIVE_GEX_WORSENING",
        "NO_ALERT",
        "GEX_FLIP_POSITIVE",
    ]


def test_sign_change_through_neutral_regime_is_not_a_gex_flip(spark):
    alerts_df = gex_flip_alert(
        gex_trend(make_snapshots_df(spark, "net_gex", {0: -5, 1: 1e-7, 2: 5}))
    )
    assert collect_tuples(alerts_df, "gex_regime alert_type", by="pull_date") == [
        ("NEUTRAL", "REGIME_CHANGE"),
        ("POSITIVE_EXPANDING", "REGIME_CHANGE"),
    ]


def test_expiry_buckets_end_at_45_and_90_days(spark):
    facts_df = make_facts_df(
        spark, *[fact(expiry=day(n), implied_vol=0.3) for n in (45, 46, 90, 91)]
    )
    assert collect_tuples(atm_iv(facts_df), "dte expiry_bucket") == [
        (45, "NEAR"),
        (46, "MID"),
        (91, "FAR"),
    ]


def test_ties_do_not_increase_iv_percentile(spark):
    implied_vols = [0.2, 0.3, 0.3, 0.3, 0.1, 0.9]
    facts_df = make_facts_df(
        spark, *[fact(on=n, implied_vol=iv) for n, iv in enumerate(implied_vols)]
    )
    ranked_df = iv_percentile(atm_iv(facts_df), min_obs=4)
    assert collect_tuples(
        ranked_df, "iv_percentile_252d iv_regime", by="pull_date"
    ) == [
        *[(None, "INSUFFICIENT_DATA")] * 3,
        (33.33, "IV_NORMAL"),
        (0, "IV_LOW"),
        (100, "IV_HIGH"),
    ]


def test_flow_labels_at_their_thresholds(spark):
    activity_by_strike = {1: (500, 1000), 2: (499, 900), 3: (10, 800), 4: (10, 850)}
    facts_df = make_facts_df(
        spark,
        *[fact(strike, open_interest=800) for strike in activity_by_strike],
        *[
            fact(strike, on=9, volume=volume, open_interest=oi)
            for strike, (volume, oi) in activity_by_strike.items()
        ],
        fact(5, on=9, volume=9000),
    )
    flow_df = flow_pressure(facts_df)
    labels = values(flow_df, "flow_pressure_label", by="strike")
    assert labels == ["UNUSUAL_FLOW", "POSITION_BUILD", "TRADING_CHURN", "NORMAL"]
    summary = collect_tuples(
        flow_summary(flow_df, moderate=1), "total_volume top_build_strike flow_signal"
    )
    assert summary == [(1019, 2, "MODERATE_ACTIVITY")]


def test_top_flow_alerts_are_empty_when_latest_day_has_no_alerts(spark):
    facts_df = make_facts_df(spark, fact(on=0), fact(on=1, volume=900), fact(on=2))
    assert top_flow_alerts(flow_pressure(facts_df)).isEmpty()


def test_moneyness_and_time_decay_at_their_thresholds(spark):
    positions_df = make_df(
        spark, schemas.POSITIONS, [position(warrant_expiry=day(121))]
    )
    valuations_df = compute_position_values(
        make_snapshots_df(spark, "spot", {0: 20, 1: 18, 61: 17.99}), positions_df
    )
    assert collect_tuples(valuations_df, "moneyness theta_regime", by="pull_date") == [
        ("ITM", "LOW"),
        ("NEAR_MONEY", "MEDIUM"),
        ("OTM", "HIGH"),
    ]


def test_daily_pnl_equals_market_value_without_prior_mark(spark):
    marks = [2.0, 2.5, None, 3.0]
    facts_df = make_facts_df(
        spark, *[fact(on=n, mid_price=mark) for n, mark in enumerate(marks)]
    )
    positions_df = make_df(spark, schemas.POSITIONS, [position()])
    mtm_df = position_mtm(compute_contract_marks(facts_df, positions_df), positions_df)
    assert values(mtm_df, "daily_unrealized_pnl", by="pull_date") == [20, 5, None, 30]


def test_lifecycle_milestones(spark):
    positions_df = make_df(spark, schemas.POSITIONS, [position(warrant_expiry=day(10))])
    spots_df = make_snapshots_df(spark, "spot", {0: 18, 1: 20, 2: 22, 3: 19})
    row = position_lifecycle(spots_df, positions_df).first()
    assert (row.first_atm_date, row.first_itm_date, row.pull_date) == (
        day(1),
        day(2),
        day(3),
    )
    assert (row.recovery_from_trough, row.drawdown_from_peak) == (1, 3)
    assert (row.range_position_pct, row.time_remaining_pct) == pytest.approx((25, 70))
