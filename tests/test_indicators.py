"""Test bar indicators against hand-calculated values and a reference implementation."""

import random
from collections import Counter

import pytest

from strikemart import schemas
from strikemart.operators.indicators import (
    RegimeSettings,
    bar_facts,
    bar_regime,
    sweep_regime_settings,
    wilder_indicators,
)
from strikemart.queries.common import read_deduplicated_bars
from tests.builders import day, make_df, collect_tuples, values

FOUR_BARS = [(11, 9, 10), (13, 11, 12), (12, 8, 9), (14, 10, 13)]


def make_bars_df(spark, **prices_by_ticker):
    rows = [
        {
            "ticker": ticker,
            "trade_date": day(n),
            "high": high,
            "low": low,
            "close": close,
        }
        for ticker, prices in prices_by_ticker.items()
        for n, (high, low, close) in enumerate(prices)
    ]
    return make_df(spark, schemas.BARS, rows)


def test_true_range_and_atr_warm_up(spark):
    facts_df = bar_facts(make_bars_df(spark, ABC=FOUR_BARS), period=3)
    assert collect_tuples(facts_df, "tr atr14", by="trade_date") == [
        (2, None),
        (3, None),
        (4, 3),
        (5, 4),
    ]


def test_regime_starts_after_warm_up(spark):
    facts_df = bar_facts(make_bars_df(spark, ABC=FOUR_BARS), period=3)
    regime_df = bar_regime(facts_df, settings=RegimeSettings(adx_period=3))
    assert collect_tuples(
        regime_df, "adx14 atr_percentile_60d regime", by="trade_date"
    ) == [
        (0, 0, "LOW_VOL_RANGE"),
        (50, 100, "STRONG_TREND"),
    ]


def test_later_bars_restate_percentile_only_with_unbounded_lookback(spark):
    facts_df = bar_facts(make_bars_df(spark, ABC=[*FOUR_BARS, (40, 10, 20)]), period=3)

    def get_percentiles(lookback):
        return values(
            bar_regime(facts_df, lookback), "atr_percentile_60d", by="trade_date"
        )

    assert get_percentiles(None) == [0, 50, 100]
    assert get_percentiles(60) == [0, 100, 100]


def smooth(series, period):
    seed_values, result, mean = [], [], None
    for value in series:
        if mean is not None:
            mean = (mean * (period - 1) + value) / period
        elif value is not None:
            seed_values.append(value)
            mean = sum(seed_values) / period if len(seed_values) == period else None
        result.append(mean)
    return result


def wilder_by_recursion(prices, period):
    valid_bars = [bar for bar in prices if None not in bar]
    true_ranges = [valid_bars[0][0] - valid_bars[0][1]]
    plus_dm = [0]
    minus_dm = [0]
    for (prev_high, prev_low, prev_close), (high, low, _) in zip(
        valid_bars, valid_bars[1:]
    ):
        up_move = high - prev_high
        down_move = prev_low - low
        true_ranges.append(
            max(high - low, abs(high - prev_close), abs(low - prev_close))
        )
        plus_dm.append(up_move if up_move > max(down_move, 0) else 0)
        minus_dm.append(down_move if down_move > max(up_move, 0) else 0)

    def to_percent(value, total):
        return None if total is None else 100 * value / total if total > 0 else 0

    atr = smooth(true_ranges, period)
    plus_di, minus_di = (
        list(map(to_percent, smooth(dm, period), atr)) for dm in (plus_dm, minus_dm)
    )
    dx = [
        None if p is None else to_percent(abs(p - m), p + m)
        for p, m in zip(plus_di, minus_di)
    ]
    return list(zip(atr, plus_di, minus_di, smooth(dx, period)))


@pytest.mark.parametrize("period", [2, 14])
def test_wilder_smoothing_matches_recursive_formula_on_long_series(spark, period):
    rng = random.Random(period)

    def sample_price():
        return rng.choices([rng.uniform(90, 110), 1000.0, None], [97, 1, 2])[0]

    long_series = [
        (sample_price(), sample_price(), sample_price()) for _ in range(12_000)
    ]
    series = {
        "LONG": long_series,
        "MUTE": [(5, 5, 5)] * 40,
        "SHORT": [(9, 11, 10), *FOUR_BARS],
    }
    smoothed_df = wilder_indicators(make_bars_df(spark, **series), period)
    rows = collect_tuples(
        smoothed_df, "wilder_atr plus_di minus_di wilder_adx", by="ticker trade_date"
    )
    expected = [
        row for prices in series.values() for row in wilder_by_recursion(prices, period)
    ]
    for actual_row, expected_row in zip(rows, expected, strict=True):
        assert actual_row == pytest.approx(expected_row, abs=1e-8)


def test_parameter_sweep_matches_per_setting_classification(spark, awkward):
    bars_df = spark.createDataFrame(read_deduplicated_bars(spark, awkward).toArrow())
    param_sets = [
        (7, 28, 20, 10, 90),
        (7, 7, 30, 25, 75),
        (7, 7, 20, 25, 75),
        (28, 14, 25, 10, 90),
    ]
    grid = [RegimeSettings(), *(RegimeSettings(*params) for params in param_sets)]

    def get_labels(setting):
        regime_df = bar_regime(bar_facts(bars_df, setting.atr_period), settings=setting)
        return {
            (t, dt): label
            for t, dt, label in collect_tuples(regime_df, "ticker trade_date regime")
        }

    baseline = get_labels(grid[0])
    counts = Counter()
    streaks = Counter()
    changed = Counter()
    for setting in grid:
        previous_key = None
        for (ticker, trade_date), label in get_labels(setting).items():
            key = (*setting, ticker, label)
            counts[key] += 1
            streaks[key] += key != previous_key
            changed[key] += label != baseline.get((ticker, trade_date))
            previous_key = key
    expected = sorted(
        (*key, n, streaks[key], changed[key]) for key, n in counts.items()
    )
    assert (
        sorted(map(tuple, sweep_regime_settings(bars_df, grid).collect())) == expected
    )
