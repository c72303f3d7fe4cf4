"""Range, trend and regime indicators over daily bars. They all share one shuffle by ticker."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    last,
    lit,
    log,
    percent_rank,
    row_number,
    stddev_samp,
    struct,
    when,
)

from strikemart import schemas
from strikemart.functions.aggregates import count_below
from strikemart.functions.labels import first_match
from strikemart.functions.numeric import round_half_away
from strikemart.schemas import BAR_DAY

PERIOD = 14
TRADING_DAYS_PER_YEAR = 252

_NEGLIGIBLE_WEIGHT = 1e-100


class RegimeSettings(NamedTuple):
    """ATR and ADX periods, and the thresholds used to classify a bar's regime."""

    atr_period: int = PERIOD
    adx_period: int = PERIOD
    adx_threshold: float = 25
    range_low: float = 25
    range_high: float = 75

    def label(self, adx: Column, atr_percentile: Column) -> Column:
        is_trending = adx >= self.adx_threshold
        rules = {
            "STRONG_TREND": is_trending & (atr_percentile > self.range_high),
            "TRENDING": is_trending,
            "LOW_VOL_RANGE": atr_percentile < self.range_low,
        }
        return first_match(rules, "RANGING")


def bar_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. One bar per day bounds the partition size."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def _trailing_window(num_bars: int) -> WindowSpec:
    return bar_window().rowsBetween(1 - num_bars, Window.currentRow)


def _lag(name: str) -> Column:
    return lag(name).over(bar_window())


def _safe_percent(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator * 100 / denominator).otherwise(0.0)


def with_true_range(bars: DataFrame) -> DataFrame:
    """Add `tr`: the greatest of the day's range and its gaps from the previous close."""
    high = col("high")
    low = col("low")
    prev_close = col("_close")
    true_range = greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
    return (
        bars.withColumn("_close", _lag("close"))
        .withColumn("tr", true_range)
        .drop("_close")
    )


def with_atr(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Add `tr` and `atr14`, its simple moving average over `period` bars (null during warm-up)."""
    has_full_window = row_number().over(bar_window()) >= period
    return with_true_range(bars).withColumn(
        "atr14", when(has_full_window, avg("tr").over(_trailing_window(period)))
    )


def bar_facts(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Build the bar fact table: prices, plus true range and ATR rounded to four decimals."""
    rounded = {name: round_half_away(col(name), 4) for name in ("tr", "atr14")}
    return with_atr(bars, period).withColumns(rounded).select(*schemas.BAR_FACTS.names)


def _with_directional_movement(bars: DataFrame) -> DataFrame:
    moves = {"_up": col("high") - _lag("high"), "_down": _lag("low") - col("low")}
    up, down = col("_up"), col("_down")
    movement = {
        "plus_dm": when((up > down) & (up > 0), up).otherwise(0.0),
        "minus_dm": when((down > up) & (down > 0), down).otherwise(0.0),
    }
    return bars.withColumns(moves).withColumns(movement).drop(*moves)


def _with_indicators(smoothed: DataFrame) -> DataFrame:
    """Derive `plus_di`, `minus_di` and `dx` from `mean_plus_dm`, `mean_minus_dm` and `mean_tr`."""
    indicators = {
        f"{side}_di": _safe_percent(col(f"mean_{side}_dm"), col("mean_tr"))
        for side in ("plus", "minus")
    }
    plus_di = col("plus_di")
    minus_di = col("minus_di")
    dx = _safe_percent(F.abs(plus_di - minus_di), plus_di + minus_di)
    return smoothed.withColumns(indicators).withColumn("dx", dx)


def with_directional_index(facts: DataFrame, period: int = PERIOD) -> DataFrame:
    """Add directional movement, +DI, -DI and `dx` to the bars with a non-null `atr14`.

    Uses simple moving averages over `period` bars, with partial windows at the start of a series.
    """
    with_dm = _with_directional_movement(facts.filter(col("atr14").isNotNull()))
    means = {
        f"mean_{n}": avg(n).over(_trailing_window(period))
        for n in ("plus_dm", "minus_dm", "tr")
    }
    return _with_indicators(with_dm.withColumns(means)).drop(*means)


def with_adx(facts: DataFrame, period: int = PERIOD) -> DataFrame:
    """Apply `with_directional_index` and add `adx14`, the rolling mean of `dx` to two decimals."""
    return (
        with_directional_index(facts, period)
        .withColumn("adx14", avg("dx").over(_trailing_window(period)))
        .withColumn("adx14", round_half_away(col("adx14"), 2))
    )


def with_atr_percentile(facts: DataFrame, lookback: int | None = None) -> DataFrame:
    """Add `atr_percentile_60d`, the percent rank of `atr14`, dropping bars with a null ATR.

    By default the rank is over the ticker's whole history, so new bars restate old ranks. With
    `lookback` it is over that many trailing bars, and never changes.
    """
    if lookback is None:
        percentile = (
            percent_rank().over(Window.partitionBy("ticker").orderBy("atr14")) * 100
        )
    else:
        window = _trailing_window(lookback)
        percentile = _safe_percent(
            count_below("atr14", window), count("*").over(window) - 1
        )
    return (
        facts.filter(col("atr14").isNotNull())
        .withColumn("atr_percentile_60d", percentile)
        .withColumn("atr_percentile_60d", round_half_away(col("atr_percentile_60d"), 2))
    )


def bar_regime(
    facts: DataFrame,
    lookback: int | None = None,
    settings: RegimeSettings = RegimeSettings(),
) -> DataFrame:
    """Classify each bar's regime by its ADX and ATR percentile; see `with_atr_percentile`."""
    return (
        with_atr_percentile(with_adx(facts, settings.adx_period), lookback)
        .withColumn("regime", settings.label(col("adx14"), col("atr_percentile_60d")))
        .select(*schemas.BAR_REGIME.names)
    )


def sweep_regime_settings(bars: DataFrame, grid: Iterable[RegimeSettings]) -> DataFrame:
    """Classify all bars under each setting, and count them per setting, ticker and regime.

    `spells` counts consecutive runs of a regime. `changed_bars` counts bars whose label differs or
    is missing under the defaults. Indicators shared by several settings are computed only once.
    """
    baseline = bar_regime(bar_facts(bars)).select(
        *BAR_DAY, col("regime").alias("usual")
    )

    def classify_for_period(
        atr_period: int, settings: list[RegimeSettings]
    ) -> DataFrame:
        facts = bar_facts(bars, atr_period)
        periods = sorted({s.adx_period for s in settings})
        for period in periods:
            facts = with_adx(facts, period).withColumnRenamed("adx14", f"adx_{period}")
        current = struct("atr_percentile_60d", *[f"adx_{period}" for period in periods])
        with_previous = with_atr_percentile(facts).select(
            *BAR_DAY,
            current.alias("now"),
            lag(current).over(bar_window()).alias("before"),
        )
        results = inline(array(*map(_sweep_result, settings)))
        return with_previous.join(baseline, BAR_DAY, "left").select(
            "ticker", "usual", results
        )

    by_period = groupby(sorted(set(grid)), lambda setting: setting.atr_period)
    unioned = reduce(
        DataFrame.union,
        [classify_for_period(period, list(group)) for period, group in by_period],
    )
    return unioned.groupBy(*RegimeSettings._fields, "ticker", "regime").agg(
        count("*").alias("bars"),
        count_if(~col("regime").eqNullSafe(col("previous"))).alias("spells"),
        count_if(~col("regime").eqNullSafe(col("usual"))).alias("changed_bars"),
    )


def _sweep_result(setting: RegimeSettings) -> Column:
    def classify(bar: Column) -> Column:
        adx = bar[f"adx_{setting.adx_period}"]
        atr_percentile = bar["atr_percentile_60d"]
        return when(bar.isNotNull(), setting.label(adx, atr_percentile))

    return struct(
        *[lit(value).alias(name) for name, value in setting._asdict().items()],
        classify(col("now")).alias("regime"),
        classify(col("before")).alias("previous"),
    )


def _with_wilder_means(
    bars: DataFrame, means: Mapping[str, str], seed_bar: int, period: int
) -> DataFrame:
    """Add Wilder moving averages, given as {output name: input column}, valid from `seed_bar`.

    The recurrence unrolls to a weighted sum whose weights shrink by `decay` per bar, so it can be
    computed from a running sum of value / decay^n. To keep decay^n from underflowing a double, n
    resets in each block. Only the previous block is carried forward, since the weights of older
    blocks are below `_NEGLIGIBLE_WEIGHT`.
    """
    decay = 1 - 1 / period
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    step = greatest(col("bar_no") - seed_bar, lit(0))
    scale = F.pow(decay, step % block_size)
    block_window = Window.partitionBy("ticker", floor(step / block_size)).orderBy(
        "trade_date"
    )
    prior_window = bar_window().rowsBetween(Window.unboundedPreceding, -1)

    def smooth_within_block(input_col: str) -> Column:
        return F.sum(col(input_col) / scale).over(block_window) * scale / period

    def add_carryover(name: str) -> Column:
        block_end = when(step % block_size == block_size - 1, col(name))
        carry = coalesce(last(block_end, ignorenulls=True).over(prior_window), lit(0.0))
        return col(name) + carry * scale * decay

    blocks = bars.withColumns(
        {name: smooth_within_block(input_col) for name, input_col in means.items()}
    )
    return blocks.withColumns({name: add_carryover(name) for name in means})


def wilder_indicators(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute ATR, +DI, -DI and ADX with Wilder's smoothing."""
    with_tr = with_true_range(bars.dropna(subset=["high", "low", "close"]))
    numbered = _with_directional_movement(with_tr).withColumn(
        "bar_no", row_number().over(bar_window())
    )
    means = {f"mean_{name}": name for name in ("plus_dm", "minus_dm", "tr")}
    indicators = _with_indicators(_with_wilder_means(numbered, means, period, period))

    def mask_warmup(first_valid_bar: int, name: str) -> Column:
        return when(col("bar_no") >= first_valid_bar, col(name))

    adx_seed = 2 * period - 1
    masked = indicators.withColumn("dx", mask_warmup(period, "dx"))
    return _with_wilder_means(masked, {"mean_dx": "dx"}, adx_seed, period).select(
        *BAR_DAY,
        mask_warmup(period, "mean_tr").alias("wilder_atr"),
        mask_warmup(period, "plus_di").alias("plus_di"),
        mask_warmup(period, "minus_di").alias("minus_di"),
        mask_warmup(adx_seed, "mean_dx").alias("wilder_adx"),
    )


def compute_realized_volatility(bars: DataFrame, lookback: int = 20) -> DataFrame:
    """Compute annualised volatility over `lookback` log returns, for bars with a positive close."""
    window = _trailing_window(lookback)
    annualised = stddev_samp("log_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    has_full_window = count("log_return").over(window) == lookback
    return (
        bars.filter(col("close") > 0)
        .withColumn("log_return", log(col("close") / _lag("close")))
        .select(*BAR_DAY, when(has_full_window, annualised).alias("realized_vol"))
    )
