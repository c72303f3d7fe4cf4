"""Orchestrate the daily run of each mart.

Independent steps run concurrently. Once a step fails, no new step starts and the error is recorded
in the load log. Every step either overwrites whole partitions or merges by key, so runs are
idempotent, even after an interruption; a rerun skips completed steps whose inputs are unchanged.
Test failures are stored for review and do not block publishing. `on_step` is called with the
record of each step that is about to execute.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators.indicators import RegimeSettings
from strikemart.operators.load_log import build_step_log
from strikemart.operators.skew import can_broadcast, estimate_num_partitions
from strikemart.plans.assertions import assert_bar_mart, assert_options_mart
from strikemart.plans.bar_load import update_bars
from strikemart.plans.calendar_load import publish_calendar
from strikemart.plans.chain_load import update_chain
from strikemart.plans.layers import BarLayers
from strikemart.plans.restatement import (
    RestatedLayers,
    create_full_refresh_layers,
    record_position_changes,
)
from strikemart.plans.run import DailyRun, StepCallback, Source, logged
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.chain_table import DAILY_RUN, REFRESH
from strikemart.sources.tables import Table

_OPTIONS_JOB = "options_mart"
_BAR_JOB = "bar_mart"
_SHARED_INPUTS = ["market_holidays", "macro_events", "instruments"]
_OPTION_INPUTS = [
    *_SHARED_INPUTS,
    "option_quotes",
    "chain_documents",
    "warrant_positions",
]
_BAR_INPUTS = [*_SHARED_INPUTS, "vendor_bars"]
# These layers and their dependencies cover everything the options mart writes before its dashboard.
_OPTION_LAYERS = """
    strike_gex month_ends alerts iv_percentile flow_summary findings mtm lifecycle monitor
""".split()


def build_options_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    full_refresh: bool = False,
    on_step: StepCallback | None = None,
) -> DataFrame:
    """Load the calendar and the landed chains, write and test every layer; return the dashboard.

    Unless `full_refresh` is set, an existing mart is updated incrementally: only data affected by
    changed quotes or positions is restated. Tables and test results match a full build either way.
    """
    run = DailyRun(spark, _OPTIONS_JOB, source, target, _OPTION_INPUTS, on_step)
    with logged(run):
        if full_refresh:
            run.forget_finished_steps()
        calendar, chain = run_concurrently(
            spark, lambda: publish_calendar(run), lambda: update_chain(run)
        )
        if full_refresh or DAILY_RUN not in chain.readers():
            chain.forget_readers()
        record_position_changes(run, chain)
        if chain.readers():
            layers = RestatedLayers(run, chain, chain.stale_days(DAILY_RUN))
        else:
            layers = create_full_refresh_layers(run, chain)
        layers.build(*_OPTION_LAYERS)
        dashboard = layers.dashboard
        chain.mark_current(DAILY_RUN, REFRESH)
        run_tests = partial(assert_options_mart, layers, calendar, run.inputs)
        run_concurrently(
            spark,
            lambda: layers.latest_days,
            lambda: run.update(
                catalog.OPTIONS_TESTS, lambda table: table.publish(run_tests())
            ),
        )
        return dashboard


def build_bar_mart(
    spark: SparkSession,
    source: Source,
    target: str,
    settings: RegimeSettings = RegimeSettings(),
    on_step: StepCallback | None = None,
) -> DataFrame:
    """Load the calendar and new bars, rebuild and test the indicators; return the regime table."""
    with logged(DailyRun(spark, _BAR_JOB, source, target, _BAR_INPUTS, on_step)) as run:
        calendar, load_result = run_concurrently(
            spark, lambda: publish_calendar(run), lambda: update_bars(run)
        )
        num_partitions = (
            None
            if can_broadcast(load_result.bars)
            else estimate_num_partitions(spark, load_result.total)
        )
        write_in_place = (
            bool(num_partitions) and run.table(catalog.BARS).has_few_months()
        )
        publish = partial(run.publish, grouped=write_in_place, **settings._asdict())
        layers = BarLayers(load_result.bars, publish, settings, num_partitions)
        regime = layers.regime
        run_tests = partial(assert_bar_mart, layers, calendar, run.inputs)
        run.update(catalog.BAR_TESTS, lambda table: table.publish(run_tests()))
        return regime


def read_step_log(spark: SparkSession, target: str) -> DataFrame:
    """Return each step of a mart's daily runs, with its status and its table's row count."""
    records = Table(spark, target, catalog.LOAD_LOG).read()
    return build_step_log(records, {_OPTIONS_JOB: "options", _BAR_JOB: "bars"})
