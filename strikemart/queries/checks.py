"""Data-quality checks for both marts. A `check_` query passes when it returns no rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strikemart.functions.fence import share_exchange
from strikemart.functions.labels import first_match
from strikemart.operators import quality, reconciliation
from strikemart.operators.bars import PRICE_COLUMNS
from strikemart.operators.calendar import build_date_spine
from strikemart.operators.chain import build_daily_chain_from_stored
from strikemart.operators.contracts import is_fact
from strikemart.operators.exposure import compute_daily_totals
from strikemart.operators.volatility import atm_iv
from strikemart.plans.assertions import assert_bar_mart, assert_options_mart
from strikemart.plans.layers import (
    BarLayers,
    OptionLayers,
    FullHistoryLayers,
    make_scratch_materializer,
)
from strikemart.plans.run import start_run
from strikemart.plans.scorecard import publish_scorecard, build_scorecard
from strikemart.queries.common import (
    CHECK_TIME,
    read_deduplicated_bars,
    build_position_layers,
    build_market_layers,
    build_recent_facts,
    trading_days,
    read_unfiltered_chain,
)
from strikemart.schemas import BAR_DAY, CONTRACT_DAY
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import materialize, scratch_folder


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes with a null spot, facts with a null option type and bars with a null price."""
    # Facts always have a spot, so a quote fails in at most one layer and one scan covers both.
    is_missing_spot = col("underlying_close").isNull()
    is_missing_type = is_fact() & col("option_type").isNull()
    invalid_quotes = (
        read_unfiltered_chain(spark, folder)
        .filter(is_missing_spot | is_missing_type)
        .select(
            first_match({"chain": is_missing_spot}, "facts").alias("layer"),
            "ticker",
            col("pull_date").alias("row_date"),
            "option_symbol",
            first_match({"underlying_close": is_missing_spot}, "option_type").alias(
                "null_columns"
            ),
        )
    )
    invalid_bars = quality.check_not_null(
        read_deduplicated_bars(spark, folder), PRICE_COLUMNS
    )
    return invalid_quotes.union(
        invalid_bars.select(lit("bars"), *BAR_DAY, lit(""), "null_columns")
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find contracts listed under more than one symbol on the same day."""
    return quality.check_unique(
        build_market_layers(spark, folder).facts,
        quality.FACT_GRAIN,
        F.min("option_symbol").alias("first_symbol"),
        F.max("option_symbol").alias("last_symbol"),
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find event types, run statuses, option types and series types outside the accepted values."""
    inputs = Inputs(spark, folder)
    facts = build_position_layers(spark, folder).facts
    return (
        quality.check_accepted_values(facts, "option_type", "series_type")
        .unionByName(quality.check_accepted_values(inputs.events, "event_type"))
        .unionByName(quality.check_accepted_values(inputs.load_log, "run_status"))
    )


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact, volatility and bar dates that are missing from the calendar."""
    benchmark_cols = "strike option_type series_type dte spot implied_vol".split()
    facts = share_exchange(
        build_position_layers(spark, folder).facts.select(
            *CONTRACT_DAY, "expiry", *benchmark_cols
        )
    )
    date_spine = build_date_spine(spark)

    def find_orphan_dates(df: DataFrame, **relations: str) -> DataFrame:
        return quality.check_calendar_dates(df, relations, date_spine)

    return (
        find_orphan_dates(facts, fact_pull_date="pull_date", fact_expiry="expiry")
        .unionByName(find_orphan_dates(atm_iv(facts), iv_pull_date="pull_date"))
        .unionByName(
            find_orphan_dates(
                read_deduplicated_bars(spark, folder), bar_trade_date="trade_date"
            )
        )
    )


def check_freshness(
    spark: SparkSession, folder: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Return the age and status of each ticker's latest load per mart, including passing rows."""
    marts = {
        "options": Inputs(spark, folder).quotes,
        "bars": read_deduplicated_bars(spark, folder),
    }
    results = {mart: quality.check_freshness(df, as_of) for mart, df in marts.items()}
    return quality.union_findings("mart", results)


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker-days whose chain has too few or too many contracts."""
    chain = read_unfiltered_chain(spark, folder)
    return quality.check_row_count(chain, Inputs(spark, folder).instruments)


def check_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker-days where more than 5% of facts have a null gamma, delta or volatility."""
    return quality.check_null_rate(build_market_layers(spark, folder).facts)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range spot prices and bar closes."""
    instruments = Inputs(spark, folder).instruments
    facts = build_market_layers(spark, folder).facts
    bars = read_deduplicated_bars(spark, folder)
    check = quality.check_price_range
    findings = {
        "facts": check(facts, "pull_date", "spot", instruments, quality.SPOT_LIMITS),
        "bars": check(
            bars, "trade_date", "close", instruments, quality.BAR_CLOSE_LIMITS
        ),
    }
    return quality.union_findings("layer", findings)


def check_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers whose latest net exposure is over 3 standard deviations from the recent mean."""
    return quality.check_zscore(
        compute_daily_totals(build_recent_facts(spark, folder, quality.BASELINE_DAYS))
    )


def pull_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a ticker's chain was not pulled."""
    return quality.find_pull_gaps(
        Inputs(spark, folder).quotes, trading_days(spark, folder)
    )


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both marts' daily metrics against external sources for each rule."""
    inputs = Inputs(spark, folder)
    snapshot = build_market_layers(spark, folder).snapshot
    metrics = reconciliation.build_mart_metrics(
        snapshot, read_deduplicated_bars(spark, folder)
    )
    return reconciliation.reconcile(
        metrics, inputs.outside_metrics, inputs.reconciliation_rules
    )


def _options_under_test(spark: SparkSession, folder: str) -> OptionLayers:
    reused_specs = (
        catalog.CHAIN,
        catalog.DAILY_SNAPSHOT,
        catalog.IV_PERCENTILE,
        catalog.PULL_FINDINGS,
    )
    inputs = Inputs(spark, folder)
    materializer = make_scratch_materializer(*reused_specs)
    chain = materializer(catalog.CHAIN, build_daily_chain_from_stored(inputs.quotes))
    layers = FullHistoryLayers(chain, inputs.positions, materializer)
    layers.build("snapshot", "iv_percentile", "findings")
    return layers


def _bars_under_test(spark: SparkSession, folder: str) -> BarLayers:
    bars = materialize(read_deduplicated_bars(spark, folder))
    return BarLayers(
        bars, make_scratch_materializer(catalog.BAR_FACTS, catalog.BAR_REGIME)
    )


def options_mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the options mart's data tests and return the failure count for each."""
    with start_run(
        spark, "options_tests", folder, scratch_folder(spark, "mart")
    ) as run:
        layers = _options_under_test(spark, folder)
        calendar = trading_days(spark, folder)
        return run.publish(
            catalog.OPTIONS_TESTS, assert_options_mart(layers, calendar, run.inputs)
        )


def bar_mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bar mart's data tests and return the failure count for each."""
    with start_run(spark, "bar_tests", folder, scratch_folder(spark, "mart")) as run:
        layers = _bars_under_test(spark, folder)
        calendar = build_date_spine(spark)
        return run.publish(
            catalog.BAR_TESTS, assert_bar_mart(layers, calendar, run.inputs)
        )


def quality_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Return each mart's violation count and status for the eight control classes."""
    with start_run(spark, "scorecard", folder, scratch_folder(spark, "mart")) as run:
        inputs = run.inputs
        calendar = trading_days(spark, folder)
        option_layers, bar_layers = run_concurrently(
            spark,
            lambda: _options_under_test(spark, folder),
            lambda: _bars_under_test(spark, folder),
        )
        test_results = run_concurrently(
            spark,
            lambda: materialize(assert_options_mart(option_layers, calendar, inputs)),
            lambda: materialize(assert_bar_mart(bar_layers, calendar, inputs)),
        )
        scorecard = build_scorecard(
            *test_results,
            inputs.quotes,
            option_layers.snapshot,
            bar_layers.bars,
            inputs,
            as_of
        )
        return publish_scorecard(run, scorecard, as_of)
