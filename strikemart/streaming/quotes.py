"""Streaming jobs for incoming option quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, sequence

from strikemart import schemas
from strikemart.operators.chain import build_daily_chain, get_latest_quotes, occ_decode
from strikemart.operators.contracts import filter_contracts, gex_contribution
from strikemart.operators.exposure import compute_daily_totals
from strikemart.operators.flow import ALERT_LABELS, with_flow_label
from strikemart.operators.merge import find_new_or_updated_rows
from strikemart.operators.positions import position_lifecycle
from strikemart.operators.trend import TREND_DAYS, with_gex_alert, with_gex_regime
from strikemart.schemas import CONTRACT, CONTRACT_DAY, TICKER_DAY, select_fields
from strikemart.sources.catalog import PULL_DAY, PULL_MONTH
from strikemart.sources.scratch import cached
from strikemart.sources.tables import Partitioning, TableSpec
from strikemart.streaming.base import TableStream

_VERSION_COLUMNS = ["pull_ts_utc"]
_QUOTE_COLUMNS = (
    "pull_date ticker option_symbol pull_ts_utc open_interest underlying_close"
)

LATEST_QUOTES = TableSpec(
    "latest_quotes",
    select_fields(schemas.CHAIN, f"{_QUOTE_COLUMNS} gamma"),
    CONTRACT_DAY,
    PULL_DAY,
    atomic=True,
)
# Partitioning by expiry keeps a contract's history in one partition and prunes expired contracts.
SEEN_FLOW = TableSpec(
    "seen_quotes",
    select_fields(schemas.CHAIN, f"{_QUOTE_COLUMNS} volume expiry"),
    CONTRACT_DAY,
    Partitioning("expiry", monthly=True),
    atomic=True,
)
DAILY_TOTALS = TableSpec("daily_totals", schemas.DAILY_TOTALS, TICKER_DAY, PULL_MONTH)
GEX_ALERTS = TableSpec(
    "alerts",
    select_fields(
        schemas.GEX_FLIP_ALERT,
        "pull_date ticker alert_type net_gex prev_net_gex gex_regime prev_gex_regime",
    ),
    TICKER_DAY,
    PULL_MONTH,
)
FLOW_ALERTS = TableSpec(
    "alerts",
    select_fields(
        schemas.FLOW_PRESSURE,
        "pull_date ticker option_symbol volume open_interest oi_delta_1d flow_pressure_label",
    ),
    CONTRACT_DAY,
    PULL_MONTH,
)
MILESTONES = TableSpec(
    "milestones",
    select_fields(
        schemas.POSITION_LIFECYCLE,
        """position_id ticker pull_date spot moneyness first_observed_date first_atm_date
        first_itm_date peak_spot peak_spot_date trough_spot trough_spot_date total_observations""",
    ),
    ["position_id"],
)


class DailyGexStream(TableStream):
    """Incrementally update spot, gamma exposure and put/call ratio per ticker and day."""

    name = "daily_gex"
    output = DAILY_TOTALS
    deltas = (LATEST_QUOTES,)

    def rows(self) -> DataFrame:
        return self.landing("option_quotes").select(*LATEST_QUOTES.schema.names)

    def apply(self, batch: DataFrame) -> None:
        quotes_table = self.table(LATEST_QUOTES)
        quotes_table.upsert_newer(get_latest_quotes(batch), _VERSION_COLUMNS)
        with cached(batch.select(*TICKER_DAY).distinct()) as batch_keys:
            facts = gex_contribution(
                filter_contracts(occ_decode(quotes_table.read_matching(batch_keys)))
            )
            self.table(DAILY_TOTALS).replace(compute_daily_totals(facts), batch_keys)
            self.restate(batch_keys)

    def restate(self, batch_keys: DataFrame) -> None:
        """Recompute tables downstream of the daily totals for the ticker-days in `batch_keys`."""


class GexAlertStream(DailyGexStream):
    """Emit gamma flip and regime alerts, and update or retract them when daily totals change."""

    name = "gex_alerts"
    output = GEX_ALERTS

    def restate(self, batch_keys: DataFrame) -> None:
        # An alert looks back one trend window for the previous day, whose regime needs one more.
        lookback_days = 2 * TREND_DAYS
        affected_keys = _expand_date_range(batch_keys, 0, lookback_days)
        history = self.table(DAILY_TOTALS).read_matching(
            _expand_date_range(batch_keys, -lookback_days, lookback_days)
        )
        alerts = with_gex_alert(with_gex_regime(history)).filter(
            col("alert_type") != "NO_ALERT"
        )
        self.table(self.output).replace(
            alerts.join(affected_keys, TICKER_DAY, "left_semi"), affected_keys
        )


def _expand_date_range(
    ticker_days: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    date_range = sequence(
        date_add("pull_date", start_offset), date_add("pull_date", end_offset)
    )
    return ticker_days.withColumn("pull_date", explode(date_range)).distinct()


class MilestoneStream(DailyGexStream):
    """Incrementally update each position's latest spot, moneyness and milestones."""

    name = "position_milestones"
    output = MILESTONES

    def restate(self, batch_keys: DataFrame) -> None:
        # A spot correction can invalidate a peak, so recompute from each ticker's full history.
        tickers = batch_keys.select("ticker").distinct()
        spots = self.table(DAILY_TOTALS).read().join(tickers, "ticker", "left_semi")
        milestones = position_lifecycle(spots, self.inputs.read("warrant_positions"))
        self.table(self.output).replace(milestones, tickers)


class FlowAlertStream(TableStream):
    """Emit unusual-flow and position-build alerts, and update them when late quotes arrive."""

    name = "flow_alerts"
    output = FLOW_ALERTS
    deltas = (SEEN_FLOW,)

    def rows(self) -> DataFrame:
        quotes = self.landing("option_quotes").fillna({"volume": 0})
        return occ_decode(quotes).select(*SEEN_FLOW.schema.names)

    def apply(self, batch: DataFrame) -> None:
        quotes_table = self.table(SEEN_FLOW)
        with cached(batch.filter(col("expiry").isNotNull()).distinct()) as quotes:
            contracts = quotes.select("expiry", *CONTRACT).distinct()
            with cached(quotes_table.read_matching(contracts)) as existing:
                self._restate(quotes, existing)
                quotes_table.upsert(
                    find_new_or_updated_rows(
                        get_latest_quotes(quotes),
                        existing,
                        CONTRACT_DAY,
                        _VERSION_COLUMNS,
                    )
                )

    def _restate(self, batch: DataFrame, existing: DataFrame) -> None:
        date_ranges = batch.groupBy(*CONTRACT).agg(
            F.min("pull_date").alias("first_touched"),
            F.max("pull_date").alias("last_touched"),
        )
        history = existing.unionByName(batch).join(date_ranges, CONTRACT)
        # A quote affects the alerts for its own date and for the contract's next fact row.
        is_affected = (col("pull_date") >= col("first_touched")) & coalesce(
            col("previous_date") <= col("last_touched"), lit(True)
        )
        labelled = with_flow_label(filter_contracts(build_daily_chain(history))).filter(
            is_affected
        )
        with cached(labelled.select(*FLOW_ALERTS.schema.names)) as recomputed:
            scope = recomputed.select(*CONTRACT_DAY).unionByName(
                batch.select(*CONTRACT_DAY)
            )
            alerts = recomputed.filter(col("flow_pressure_label").isin(ALERT_LABELS))
            self.table(self.output).replace(alerts, scope)
