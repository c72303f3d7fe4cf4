"""Queries for positions, the dashboard and the daily briefing."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strikemart.functions.fence import share_exchange
from strikemart.operators import positions
from strikemart.operators.chain import filter_call_quotes, build_daily_chain, occ_decode
from strikemart.operators.contracts import contract_facts
from strikemart.operators.exposure import daily_spot, compute_daily_totals
from strikemart.operators.ranking import latest_rows
from strikemart.operators.risk import compute_value_at_risk
from strikemart.operators.volatility import compute_spot_and_volatility
from strikemart.plans.briefing import read_briefing
from strikemart.plans.layers import LatestDayLayers, make_scratch_materializer
from strikemart.queries.common import (
    REPORT_DAY,
    build_position_layers,
    build_market_layers,
)
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import scratch_folder
from strikemart.sources.tables import Table, TableSpec

_DASHBOARD_SHARED_TABLES = (catalog.CONTRACT_FACTS, catalog.DAILY_SNAPSHOT)
_SPOT_AND_MARK = """
    pull_date ticker option_symbol expiry strike option_type dte spot pull_ts_utc mid_price theo
    last_trade_price implied_vol delta theta vega
""".split()


def _daily_spots(spark: SparkSession, folder: str) -> DataFrame:
    return compute_daily_totals(build_market_layers(spark, folder).facts)


def _contract_marks(inputs: Inputs) -> DataFrame:
    quotes = positions.filter_held_calls(
        occ_decode(filter_call_quotes(inputs.quotes)), inputs.positions
    )
    return positions.compute_contract_marks(
        contract_facts(build_daily_chain(quotes)), inputs.positions
    )


def position_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily intrinsic value, moneyness, time decay and volatility metrics per position."""
    layers = build_position_layers(spark, folder)
    return positions.position_monitor(
        compute_spot_and_volatility(layers.facts), layers.positions
    )


def position_mtm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's daily market value, P&L and Greeks from its matching listed call."""
    inputs = Inputs(spark, folder)
    return positions.position_mtm(_contract_marks(inputs), inputs.positions)


def position_pnl_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each position's daily P&L to spot move, time decay, volatility and a residual."""
    inputs = Inputs(spark, folder)
    return positions.compute_pnl_attribution(_contract_marks(inputs), inputs.positions)


def position_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's milestones to date."""
    return positions.position_lifecycle(
        _daily_spots(spark, folder), Inputs(spark, folder).positions
    )


def position_lifecycle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily point-in-time snapshots of each position's milestones."""
    positions_df = Inputs(spark, folder).positions
    return positions.position_lifecycle(
        _daily_spots(spark, folder), positions_df, every_day=True
    )


def book_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily value, P&L and Greeks per ticker and for the whole book."""
    facts = share_exchange(
        build_market_layers(spark, folder).facts.select(*_SPOT_AND_MARK)
    )
    positions_df = Inputs(spark, folder).positions
    position_values = positions.compute_position_values(daily_spot(facts), positions_df)
    marks = positions.compute_contract_marks(facts, positions_df)
    return positions.book_exposure(positions.with_marks(position_values, marks))


def book_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily 95% value at risk and expected shortfall from the past year's spot moves."""
    spots = _daily_spots(spark, folder).select("pull_date", "ticker", "spot")
    return compute_value_at_risk(spots, Inputs(spark, folder).positions)


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Join all daily summaries into one wide row per ticker-day and position."""
    return build_position_layers(
        spark, folder, make_scratch_materializer(*_DASHBOARD_SHARED_TABLES)
    ).dashboard


def daily_briefing(
    spark: SparkSession, folder: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return latest metrics, top strikes, flow alerts, upcoming events and verdicts per position.

    The briefing is read from a scratch mart containing each ticker's latest date. Raises an
    error if the inputs produce an empty dashboard.
    """
    inputs = Inputs(spark, folder)
    mart_path = scratch_folder(spark, "mart")
    materializer = make_scratch_materializer(
        *_DASHBOARD_SHARED_TABLES, catalog.FLOW_PRESSURE
    )
    layers = LatestDayLayers(
        build_market_layers(spark, folder).chain, inputs.positions, materializer
    )

    def publish_table(spec: TableSpec, build_df: Callable[[], DataFrame]) -> None:
        Table.open(spark, mart_path, spec).publish(build_df())

    run_concurrently(
        spark,
        partial(publish_table, catalog.DASHBOARD, lambda: layers.dashboard),
        partial(publish_table, catalog.STRIKE_GEX, lambda: layers.strike_gex),
        partial(publish_table, catalog.FLOW_PRESSURE, lambda: latest_rows(layers.flow)),
        partial(publish_table, catalog.LATEST_DAYS, lambda: layers.latest_days),
        partial(publish_table, catalog.EVENTS, lambda: inputs.events),
    )
    return read_briefing(spark, mart_path, as_of)
