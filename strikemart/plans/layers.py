"""Define the layers of each mart and the dependencies between them.

Each layer is defined lazily on first access and passed to a materializer. A mart build writes
every layer to a table. A query materializes none, or only those that it reads repeatedly.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from strikemart.operators import (
    contracts,
    dashboard,
    exposure,
    flow,
    indicators,
    positions,
    snapshot,
    spots,
    trend,
    volatility,
)
from strikemart.operators.dealing import (
    Partitioner,
    make_month_partitioner,
    make_ticker_partitioner,
)
from strikemart.operators.findings import pull_findings
from strikemart.operators.indicators import RegimeSettings
from strikemart.operators.ranking import latest_days
from strikemart.operators.skew import can_broadcast, split_skewed_groups
from strikemart.schemas import TICKER_DAY
from strikemart.session import locked_cached_property, run_concurrently
from strikemart.sources import catalog
from strikemart.sources.scratch import materialize
from strikemart.sources.tables import TableSpec

Materializer = Callable[[TableSpec, DataFrame], DataFrame]

# Vendor columns that no downstream layer reads.
_PASSTHROUGH_COLUMNS = {
    catalog.CHAIN.name: """
        bid_size ask_size price_change percent_change prev_day_close opt_open opt_high opt_low tick
        last_trade_time
    """.split(),
    catalog.CONTRACT_FACTS.name: "bid ask rho provider vendor_timestamp".split(),
}


def make_scratch_materializer(*shared_specs: TableSpec) -> Materializer:
    """Return a materializer that writes the given layers to scratch storage; others stay lazy.

    Intended for queries that end in aggregates, so passthrough columns are dropped.
    """

    def materialize_if_shared(spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec not in shared_specs:
            return df
        return materialize(df.drop(*_PASSTHROUGH_COLUMNS.get(spec.name, ())))

    return materialize_if_shared


LAZY_MATERIALIZER = make_scratch_materializer()


class OptionLayers:
    """Options mart layers over a daily chain. Missing spots are filled from `fallback_spots`."""

    def __init__(
        self,
        daily_chain: DataFrame,
        holdings: DataFrame | None = None,
        materializer: Materializer = LAZY_MATERIALIZER,
        fallback_spots: DataFrame | None = None,
    ):
        self.chain = daily_chain
        self.positions = holdings
        self._keep = materializer
        self._fallbacks = fallback_spots

    def build(self, *layer_names: str) -> None:
        """Build layers concurrently. Each waits for its upstream layers, which are built once."""
        run_concurrently(
            self.chain.sparkSession,
            *[partial(getattr, self, name) for name in layer_names]
        )

    def flow_history(self) -> DataFrame:
        """Return the facts used to compute flow. A restatement needs only a subset."""
        return self.facts

    def mark_history(self) -> DataFrame:
        """Return the facts used to mark positions to market. A restatement needs only a subset."""
        return self.facts

    def valued_days(self, df: DataFrame) -> DataFrame:
        """Return the rows for position valuation dates. A restatement needs only a subset."""
        return df

    def placed(self, df: DataFrame) -> DataFrame:
        """Prepare daily rows for the fan-out join to positions. A full build repartitions them."""
        return df

    @locked_cached_property
    def facts(self) -> DataFrame:
        quotes = self.chain
        if self._fallbacks is not None:
            quotes = spots.with_fallback_spots(quotes, self._fallbacks)
        return self._keep(
            catalog.CONTRACT_FACTS, contracts.contract_facts(quotes, self.positions)
        )

    @locked_cached_property
    def month_ends(self) -> DataFrame:
        return self._keep(
            catalog.MONTH_END_FACTS, contracts.month_end_facts(self.facts)
        )

    @locked_cached_property
    def strike_gex(self) -> DataFrame:
        return self._keep(catalog.STRIKE_GEX, exposure.strike_gex(self.facts))

    @locked_cached_property
    def snapshot(self) -> DataFrame:
        return self._keep(catalog.DAILY_SNAPSHOT, snapshot.daily_snapshot(self.facts))

    @locked_cached_property
    def trend(self) -> DataFrame:
        return self._keep(catalog.GEX_TREND, trend.gex_trend(self.snapshot))

    @locked_cached_property
    def alerts(self) -> DataFrame:
        return self._keep(catalog.GEX_FLIP_ALERT, trend.gex_flip_alert(self.trend))

    @locked_cached_property
    def atm_iv(self) -> DataFrame:
        return self._keep(catalog.ATM_IV, volatility.atm_iv(self.facts))

    @locked_cached_property
    def iv_percentile(self) -> DataFrame:
        return self._keep(catalog.IV_PERCENTILE, volatility.iv_percentile(self.atm_iv))

    @locked_cached_property
    def flow(self) -> DataFrame:
        return self._keep(
            catalog.FLOW_PRESSURE, flow.flow_pressure(self.flow_history())
        )

    @locked_cached_property
    def flow_summary(self) -> DataFrame:
        return self._keep(catalog.FLOW_SUMMARY, flow.flow_summary(self.flow))

    @locked_cached_property
    def findings(self) -> DataFrame:
        return self._keep(
            catalog.PULL_FINDINGS, pull_findings(self.chain, self.facts, self.flow)
        )

    @locked_cached_property
    def monitor(self) -> DataFrame:
        volatility_context = volatility.get_volatility_context(self.iv_percentile)
        daily_metrics = self.valued_days(self.snapshot).join(
            volatility_context, TICKER_DAY, "left"
        )
        df = positions.position_monitor(self.placed(daily_metrics), self.positions)
        return self._keep(catalog.POSITION_MONITOR, df)

    @locked_cached_property
    def marks(self) -> DataFrame:
        return self.valued_days(
            positions.compute_contract_marks(self.mark_history(), self.positions)
        )

    @locked_cached_property
    def mtm(self) -> DataFrame:
        df = positions.position_mtm(self.placed(self.marks), self.positions)
        return self._keep(catalog.POSITION_MTM, df)

    @locked_cached_property
    def lifecycle(self) -> DataFrame:
        df = positions.position_lifecycle(self.snapshot, self.positions)
        return self._keep(catalog.POSITION_LIFECYCLE, df)

    @locked_cached_property
    def market_days(self) -> DataFrame:
        summaries = (self.trend, self.alerts, self.iv_percentile, self.flow_summary)
        return dashboard.market_days(self.snapshot, *summaries)

    @locked_cached_property
    def dashboard(self) -> DataFrame:
        daily_metrics = self.placed(self.valued_days(self.market_days))
        df = dashboard.dashboard(daily_metrics, self.positions, self.placed(self.marks))
        return self._keep(catalog.DASHBOARD, df)

    @locked_cached_property
    def latest_days(self) -> DataFrame:
        latest_flow_days = latest_days(self.flow_summary).withColumnRenamed(
            "pull_date", "flow_date"
        )
        df = latest_days(self.trend).join(latest_flow_days, "ticker", "left")
        return self._keep(catalog.LATEST_DAYS, df)


class StoredLayers(OptionLayers):
    """Layers over a stored chain, whose facts are cheap to count.

    A ticker-day that fits in one task is aggregated with a single shuffle. Only skewed ticker-days
    are split into bands, which takes several shuffles.
    """

    @locked_cached_property
    def strike_gex(self) -> DataFrame:
        return self._keep(catalog.STRIKE_GEX, self._by_day(exposure.strike_gex))

    @locked_cached_property
    def snapshot(self) -> DataFrame:
        return self._keep(catalog.DAILY_SNAPSHOT, self._by_day(snapshot.daily_snapshot))

    @locked_cached_property
    def _days_by_size(self) -> tuple[DataFrame, DataFrame | None]:
        return split_skewed_groups(self.facts, TICKER_DAY)

    def _by_day(self, aggregate_fn: Callable[..., DataFrame]) -> DataFrame:
        """Apply `aggregate_fn` to all facts and return the result clustered by date."""
        unskewed_df, skewed_df = self._days_by_size
        df = aggregate_fn(unskewed_df, whole_days=True)
        if skewed_df is None:
            return df
        return df.unionByName(aggregate_fn(skewed_df).hint("rebalance", "pull_date"))


class FullHistoryLayers(StoredLayers):
    """Layers over the full history of a stored chain, with partitions balanced by row count.

    Contracts are partitioned by ticker, and daily rows by month before the join to positions.
    Flow and the per-position layers can therefore be written without another shuffle.
    """

    def placed(self, df: DataFrame) -> DataFrame:
        return self._by_month(df) if can_broadcast(self.positions) else df

    @locked_cached_property
    def month_ends(self) -> DataFrame:
        df = contracts.get_month_end_facts_from_stored(self.facts, self._by_ticker)
        return self._keep(catalog.MONTH_END_FACTS, df)

    @locked_cached_property
    def flow(self) -> DataFrame:
        df = flow.flow_pressure(self.facts, deal=self._by_ticker)
        return self._keep(catalog.FLOW_PRESSURE, df)

    @locked_cached_property
    def findings(self) -> DataFrame:
        df = pull_findings(self.chain, self.facts, self.flow, self._by_ticker)
        return self._keep(catalog.PULL_FINDINGS, df)

    @locked_cached_property
    def _by_ticker(self) -> Partitioner:
        return make_ticker_partitioner(self.chain)

    @locked_cached_property
    def _by_month(self) -> Callable[[DataFrame], DataFrame]:
        return make_month_partitioner(self.snapshot, self.positions)


class LatestDayLayers(OptionLayers):
    """Flow, marks and the dashboard for each ticker's latest day only.

    These need only the latest two facts per contract, which avoids sorting its full history. Flow
    for earlier days is incomplete.
    """

    @locked_cached_property
    def _last_facts(self) -> DataFrame:
        return materialize(contracts.get_latest_facts(self.facts, 2))

    def flow_history(self) -> DataFrame:
        return self._last_facts

    def mark_history(self) -> DataFrame:
        return self._last_facts

    def valued_days(self, df: DataFrame) -> DataFrame:
        return df.join(latest_days(self._last_facts), TICKER_DAY, "left_semi")

    @locked_cached_property
    def strike_gex(self) -> DataFrame:
        return exposure.strike_gex(self.valued_days(self._last_facts))


class BarLayers:
    """Bar mart layers over one bar per ticker and day.

    `tasks` sets the number of partitions; by default Spark chooses it.
    """

    def __init__(
        self,
        bars: DataFrame,
        materializer: Materializer = LAZY_MATERIALIZER,
        settings: RegimeSettings = RegimeSettings(),
        tasks: int | None = None,
    ):
        self.bars = bars
        self._keep = materializer
        self._settings = settings
        self._tasks = tasks

    def _by_ticker(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, "ticker") if self._tasks else df

    @locked_cached_property
    def facts(self) -> DataFrame:
        df = indicators.bar_facts(self._by_ticker(self.bars), self._settings.atr_period)
        return self._keep(catalog.BAR_FACTS, df)

    @locked_cached_property
    def regime(self) -> DataFrame:
        df = indicators.bar_regime(self._by_ticker(self.facts), settings=self._settings)
        return self._keep(catalog.BAR_REGIME, df)
