"""Incrementally refresh an existing options mart by restating only the affected ticker-days.

- A changed ticker-day affects its own facts, strikes, snapshot and volatility benchmark.
- Trends, ranks and flow use lookback windows, so the ticker's later days are also affected.
- Position valuations are affected on all those days and on the preceding day, which may gain or
  lose the latest-day milestones. A changed position affects every day of its ticker.

Contract-level rows are read only for the affected months. Earlier history comes from the tables
at ticker-day grain and from each unexpired contract's month-end facts.

The affected scope is an upper bound on what changes: an old quote only alters flow for its own day
and the next, and a share count alters no marks. When the scope for flow, marks or month-end facts
spans many months, the results are diffed against the stored rows and only the partitions that
differ are rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lag, lit, trunc, when

from strikemart.functions.dates import daily_window
from strikemart.operators.conform import conform_to_schema
from strikemart.operators.contracts import get_held_expiries, month_end_facts
from strikemart.operators.findings import pull_findings
from strikemart.operators.merge import (
    symmetric_difference,
    find_mismatched_groups,
    replace_rows,
)
from strikemart.operators.skew import can_broadcast, join_lookup
from strikemart.plans.layers import OptionLayers, StoredLayers, FullHistoryLayers
from strikemart.plans.run import Run
from strikemart.schemas import TICKER_DAY
from strikemart.session import locked_cached_property
from strikemart.sources import catalog
from strikemart.sources.chain_table import ChainTable
from strikemart.sources.scratch import materialize
from strikemart.sources.tables import Table, TableSpec, collect_partition_scope

_PER_DAY_TABLES = (
    catalog.CONTRACT_FACTS,
    catalog.STRIKE_GEX,
    catalog.DAILY_SNAPSHOT,
    catalog.ATM_IV,
)
_PER_POSITION_TABLES = (
    catalog.POSITION_MONITOR,
    catalog.POSITION_MTM,
    catalog.DASHBOARD,
)
_PER_CONTRACT_TABLES = (
    catalog.CONTRACT_FACTS,
    catalog.STRIKE_GEX,
    catalog.FLOW_PRESSURE,
)
_MOSTLY_UNCHANGED_TABLES = (
    catalog.FLOW_PRESSURE,
    catalog.POSITION_MTM,
    catalog.MONTH_END_FACTS,
)
# A typical daily run affects at most this many months and changes all of them.
_RECENT_MONTHS = 2


def record_position_changes(run: Run, chain: ChainTable) -> None:
    """Mark the chain's ticker-days affected by position changes as stale and save the positions."""
    valued_table = run.table(catalog.VALUED_POSITIONS)
    positions = run.inputs.positions
    if chain.readers():
        changed_positions = materialize(
            symmetric_difference(valued_table.read(), positions)
        )
        if changed_positions.isEmpty():
            return
        chain.mark_stale(
            changed_positions.withColumn("pull_date", lit(None).cast("date"))
        )
        # Adding or removing a held expiry changes the series type of all its historical facts.
        expiries = materialize(
            symmetric_difference(
                get_held_expiries(valued_table.read()), get_held_expiries(positions)
            )
        )
        if not expiries.isEmpty():
            fact_expiries = (
                run.table(catalog.CONTRACT_FACTS).read().select(*TICKER_DAY, "expiry")
            )
            chain.mark_stale(
                fact_expiries.distinct().join(expiries, expiries.columns, "left_semi")
            )
    valued_table.publish(positions)


def create_full_refresh_layers(run: Run, chain: ChainTable) -> OptionLayers:
    """Create layers over the full stored chain. Accessing a layer rebuilds its table."""
    quotes = chain.read()
    positions = run.inputs.positions
    fallbacks = _fallbacks(run)

    def publish(spec: TableSpec, rows: DataFrame) -> DataFrame:
        if spec is catalog.FLOW_PRESSURE:
            return run.publish(
                spec, rows, not can_broadcast(quotes) and chain.has_few_months()
            )
        return run.publish(
            spec,
            rows,
            is_whole_layer_clustered_by_date(spec, quotes, positions, fallbacks),
        )

    return FullHistoryLayers(quotes, positions, publish, fallbacks)


def is_whole_layer_clustered_by_date(
    spec: TableSpec,
    chain: DataFrame,
    positions: DataFrame,
    fallbacks: DataFrame | None = None,
) -> bool:
    """Like `is_clustered_by_date`, but for `FullHistoryLayers`, which values positions by month."""
    if spec in _PER_POSITION_TABLES:
        return can_broadcast(positions) and not can_broadcast(chain)
    return is_clustered_by_date(spec, chain, positions, fallbacks)


def is_clustered_by_date(
    spec: TableSpec, chain: DataFrame, *lookups: DataFrame | None
) -> bool:
    """Return whether a layer is clustered by date and should be written without a shuffle.

    Strikes are aggregated within date ranges. Facts keep the partitioning of the stored `chain`
    unless one of the joined `lookups` is too large to broadcast. Layers built from a small chain
    are always repartitioned to reduce the number of output files.
    """
    if spec not in (catalog.CONTRACT_FACTS, catalog.STRIKE_GEX) or can_broadcast(chain):
        return False
    return spec is catalog.STRIKE_GEX or all(
        df is None or can_broadcast(df) for df in lookups
    )


def _fallbacks(run: Run) -> DataFrame | None:
    table = run.table(catalog.SPOT_FALLBACKS)
    return None if table.is_empty() else table.read()


class TickerDays:
    """A set of stored ticker-days and the partition scope that contains them."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.select(*TICKER_DAY)
        self.dates = collect_partition_scope(self.rows)

    def of(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.rows, TICKER_DAY, "left_semi").select(*rows.columns)

    def read(self, table: Table) -> DataFrame:
        return self.of(table.read_days(self.dates))

    def restate(self, table: Table, rows: DataFrame) -> None:
        table.rewrite(
            self.dates, lambda stored: replace_rows(stored, self.of(rows), self.rows)
        )

    def restate_differences(self, table: Table, rows: DataFrame) -> None:
        """Restate only the ticker-days where `rows` differ from the stored rows."""
        new_rows = materialize(conform_to_schema(self.of(rows), table.spec.schema))
        changed_days = find_mismatched_groups(self.read(table), new_rows, TICKER_DAY)
        TickerDays(materialize(changed_days)).restate(table, new_rows)

    def months(self) -> int:
        return len({day.replace(day=1) for day in self.dates})


class RestatedLayers(StoredLayers):
    """Layers of a stored mart. Accessing a layer restates the rows affected by `stale_days`.

    Contract-level layers return only the restated days; all other layers return the full table.
    """

    def __init__(self, run: Run, chain: ChainTable, stale_days: DataFrame):
        self._run = run
        self._chain_table = chain
        self._stale = materialize(stale_days)
        self.changed = TickerDays(self._stale.dropna())
        changed_quotes = self.changed.read(chain)
        super().__init__(
            changed_quotes, run.inputs.positions, self._restate, _fallbacks(run)
        )

    @locked_cached_property
    def month_ends(self) -> DataFrame:
        facts = self._later_months.read(self._run.table(catalog.CONTRACT_FACTS))
        return self._restate(catalog.MONTH_END_FACTS, month_end_facts(facts))

    @locked_cached_property
    def findings(self) -> DataFrame:
        chain = self._later.read(self._chain_table)
        facts = self._later.read(self._run.table(catalog.CONTRACT_FACTS))
        return self._restate(
            catalog.PULL_FINDINGS, pull_findings(chain, facts, self.flow)
        )

    def flow_history(self) -> DataFrame:
        return self._with_carried_facts(self._later_months)

    def mark_history(self) -> DataFrame:
        return self._with_carried_facts(self._from(trunc("valued_from", "month")))

    def valued_days(self, rows: DataFrame) -> DataFrame:
        return self._valued.of(rows)

    def _restate(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        def restate(table: Table) -> None:
            if not spec.partitioning:
                table.publish(rows)
            elif (
                spec in _MOSTLY_UNCHANGED_TABLES
                and self._reach(spec).months() > _RECENT_MONTHS
            ):
                self._reach(spec).restate_differences(table, rows)
            else:
                lookups = (self.positions, self._fallbacks, self.changed.rows)
                is_clustered = is_clustered_by_date(spec, self.chain, *lookups)
                self._reach(spec).restate(table.in_place(is_clustered), rows)

        table = self._run.update(spec, restate)
        return (
            self._reach(spec).read(table)
            if spec in _PER_CONTRACT_TABLES
            else table.read()
        )

    def _reach(self, spec: TableSpec) -> TickerDays:
        if spec in _PER_DAY_TABLES:
            return self.changed
        if spec in _PER_POSITION_TABLES:
            return self._valued
        return self._later_months if spec is catalog.MONTH_END_FACTS else self._later

    @locked_cached_property
    def _calendar(self) -> DataFrame:
        """All days of each stale ticker, with its first changed date and first date to revalue."""
        day = col("pull_date")
        ticker_window = Window.partitionBy("ticker")
        stale_days = self._stale.withColumn("stale", lit(True))
        stored_days = self.snapshot.join(self._stale, "ticker", "left_semi").select(
            *TICKER_DAY
        )
        all_days = stale_days.unionByName(stored_days, allowMissingColumns=True)
        prev_day = coalesce(lag(day).over(daily_window("ticker")), day)
        first_prev_day = F.min(when(col("stale"), col("eve"))).over(ticker_window)
        positions_changed = bool_or(day.isNull()).over(ticker_window)
        start_dates = {
            "changed_from": F.min(when(col("stale"), day)).over(ticker_window),
            "valued_from": when(
                positions_changed, F.min(day).over(ticker_window)
            ).otherwise(first_prev_day),
        }
        distinct_days = all_days.groupBy(*TICKER_DAY).agg(
            bool_or("stale").alias("stale")
        )
        return materialize(
            distinct_days.withColumn("eve", prev_day).withColumns(start_dates)
        )

    def _from(self, start_date: Column) -> TickerDays:
        return TickerDays(self._calendar.filter(col("pull_date") >= start_date))

    @locked_cached_property
    def _later(self) -> TickerDays:
        return self._from(col("changed_from"))

    @locked_cached_property
    def _later_months(self) -> TickerDays:
        return self._from(trunc("changed_from", "month"))

    @locked_cached_property
    def _valued(self) -> TickerDays:
        return self._from(col("valued_from"))

    def _with_carried_facts(self, months: TickerDays) -> DataFrame:
        """Return facts for `months`, plus earlier month-end facts for unexpired contracts."""
        facts = months.read(self._run.table(catalog.CONTRACT_FACTS))
        if not months.dates:
            return facts
        start_dates = months.rows.groupBy("ticker").agg(
            F.min("pull_date").alias("start")
        )
        unexpired_facts = self.month_ends.filter(col("expiry") > min(months.dates))
        prior_facts = join_lookup(unexpired_facts, start_dates, ["ticker"]).filter(
            "pull_date < start"
        )
        return facts.unionByName(prior_facts.drop("start"), allowMissingColumns=True)
