"""Tests for data quality checks at their thresholds and build assertions with injected defects."""

from pyspark.sql.functions import lit

from strikemart import schemas
from strikemart.operators import quality
from strikemart.operators.bars import build_daily_bars
from strikemart.operators.calendar import (
    build_date_spine,
    build_trading_calendar,
    with_trading_days,
)
from strikemart.operators.chain import build_daily_chain
from strikemart.plans.assertions import assert_bar_mart, assert_options_mart
from strikemart.plans.layers import BarLayers, OptionLayers
from strikemart.queries import checks
from strikemart.sources.inputs import Inputs
from tests.builders import (
    timestamp_at,
    day,
    fact,
    make_facts_df,
    make_df,
    quote,
    symbol,
    collect_tuples,
    values,
    vendor_bar,
    write_inputs,
)


def test_key_checks_report_exactly_the_injected_violations(spark, tmp_path):
    other_root = symbol(root="ABD")
    invalid_side = symbol(30, "X")
    missing_spot = symbol(40)
    quotes = [quote(), quote(hour=22), quote(other_root), quote(invalid_side)]
    quotes += [
        quote(missing_spot, underlying_close=None),
        quote(hour=9, underlying_close=None),
    ]
    input_dir = write_inputs(
        tmp_path,
        option_quotes=quotes,
        warrant_positions=[],
        vendor_bars=[vendor_bar(0, 1, None), vendor_bar(1, 2, bar_open=100.0)],
        macro_events=[
            {"event_type": event_type} for event_type in ("FOMC", "fomc", "fomc", None)
        ],
        ingestion_jobs=[{"run_status": status} for status in ("SUCCESS", "done")],
    )
    assert collect_tuples(
        checks.check_not_null(spark, input_dir), "layer option_symbol null_columns"
    ) == [
        ("bars", "", "open,close"),
        ("chain", missing_spot, "underlying_close"),
        ("facts", invalid_side, "option_type"),
    ]
    duplicates = collect_tuples(
        checks.check_unique(spark, input_dir), "row_count first_symbol last_symbol"
    )
    assert duplicates == [(2, symbol(), other_root)]
    invalid = collect_tuples(
        checks.check_accepted_values(spark, input_dir),
        "column_name bad_value row_count",
    )
    assert invalid == [("event_type", "fomc", 2), ("run_status", "done", 1)]


def test_null_rate_passes_at_5_percent_and_fails_at_10_percent(spark):
    zeros = {"delta": 0.0, "implied_vol": 0.0}
    rows = [
        fact(n, on=d, gamma=None if n < d else 0.0, **zeros)
        for d in (1, 2)
        for n in range(20)
    ]
    failures_df = quality.check_null_rate(make_facts_df(spark, *rows))
    assert collect_tuples(failures_df, "pull_date null_gamma") == [(day(2), 2)]


def test_zscore_passes_at_exactly_three_sigma_or_with_constant_baseline(spark):
    gex_by_ticker = {
        "EDGE": [10, 12, 14, 18],
        "OVER": [10, 12, 14, 19],
        "FLAT": [0.1, 0.1, 0.1, 99],
        "PAST": [10, 12, 14, 19, 14],
    }
    rows = [
        {"ticker": ticker, "pull_date": day(n), "net_gex": gex}
        for ticker, exposures in gex_by_ticker.items()
        for n, gex in enumerate(exposures)
    ]
    daily_df = make_df(spark, schemas.DAILY_SNAPSHOT, rows)
    assert collect_tuples(quality.check_zscore(daily_df), "ticker z_score") == [
        ("OVER", 3.5)
    ]
    assert values(quality.check_zscore(daily_df, latest_only=False), "ticker") == [
        "OVER",
        "PAST",
    ]


def test_zscore_flags_outlier_when_baseline_variance_is_tiny(spark):
    exposures = [1e9, 1e9 + 1e-4, 1e9 - 1e-4, 5e9]
    rows = [
        {"ticker": "A", "pull_date": day(n), "net_gex": gex}
        for n, gex in enumerate(exposures)
    ]
    assert (
        quality.check_zscore(make_df(spark, schemas.DAILY_SNAPSHOT, rows)).count() == 1
    )


def test_freshness_status_escalates_only_above_thresholds(spark):
    ages = [-1, 26, 26.001, 48, 48.001]
    pulls_df = make_df(
        spark, schemas.QUOTES, [quote(hour=-age, ticker=str(age)) for age in ages]
    )
    statuses = values(
        quality.check_freshness(pulls_df, timestamp_at(0, 0)), "status", by="age_hours"
    )
    assert statuses == ["pass", "pass", "warn", "warn", "error"]


def test_calendar_treats_early_close_as_trading_day_and_aggregates_events(spark):
    holidays_df = make_df(
        spark, schemas.HOLIDAYS, [{"holiday_date": day(0), "early_close": True}]
    )
    events = [
        {"event_date": day(0), "event_type": kind}
        for kind in ("CPI", "CPI", "NFP", "fomc")
    ]
    spine_df = build_date_spine(spark, day(0), day(0))
    calendar_df = build_trading_calendar(
        spine_df, holidays_df, make_df(spark, schemas.EVENTS, events)
    )
    flags = collect_tuples(
        calendar_df, "is_trading_day is_holiday has_cpi has_nfp has_fomc"
    )
    assert flags == [(True, True, True, True, False)]


def test_pull_on_non_trading_day_does_not_split_gap(spark):
    holidays_df = make_df(spark, schemas.HOLIDAYS, [{"holiday_date": day(7)}])
    pulls_df = make_df(spark, schemas.QUOTES, [quote(on=n) for n in (0, 3, 7, 9)])
    gaps_df = quality.find_pull_gaps(
        pulls_df, with_trading_days(build_date_spine(spark), holidays_df)
    )
    expected = [(day(1), day(2), 2), (day(4), day(8), 2)]
    assert collect_tuples(gaps_df, "gap_start gap_end missing_days") == expected


def test_options_mart_assertions_detect_injected_defects(spark, awkward):
    inputs = Inputs(spark, awkward)
    quotes_df = make_df(spark, schemas.QUOTES, [quote(iv=0.3)])
    layers = OptionLayers(build_daily_chain(quotes_df), inputs.positions)
    invalid_columns = {"iv_percentile_252d": lit(101.0), "iv_regime": lit("IV_ODD")}
    layers.iv_percentile = layers.iv_percentile.withColumns(invalid_columns)
    layers.snapshot = layers.snapshot.withColumn(
        "max_pain_strike", lit(None).cast("double")
    )
    layers.chain = layers.chain.unionByName(layers.chain)

    results_df = assert_options_mart(layers, build_date_spine(spark), inputs)
    failures = dict(collect_tuples(results_df, "test_name failures"))
    assertion_names = [
        "keys_not_null",
        "keys_unique",
        "labels_accepted",
        "iv_percentile_range",
    ]
    assert [failures[name] for name in assertion_names] == [1, 1, 1, 1]


def test_bar_mart_assertions_detect_injected_defects(spark, awkward):
    layers = BarLayers(
        build_daily_bars(make_df(spark, schemas.VENDOR_BARS, [vendor_bar(0, 1)]))
    )
    bar = {"ticker": "ABC", "trade_date": day(0)}
    invalid_rows = [
        {**bar, "regime": "SIDEWAYS"},
        bar,
        {"ticker": "ABC", "regime": "RANGING"},
    ]
    layers.regime = make_df(spark, schemas.BAR_REGIME, invalid_rows)

    results_df = assert_bar_mart(
        layers, build_date_spine(spark), Inputs(spark, awkward)
    )
    failures = dict(collect_tuples(results_df, "test_name failures"))
    assertion_names = [
        "keys_not_null",
        "keys_unique",
        "regime_accepted",
        "regime_date_in_calendar",
    ]
    assert [failures[name] for name in assertion_names] == [1, 1, 2, 0]
