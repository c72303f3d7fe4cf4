"""Build the denormalized dashboard table and the daily briefing derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from strikemart import schemas
from strikemart.functions.labels import first_match
from strikemart.operators.positions import (
    compute_position_values,
    with_marks,
    with_position_milestones,
    with_spot_history,
)
from strikemart.operators.volatility import get_volatility_context
from strikemart.schemas import TICKER_DAY

_TREND_COLUMNS = "gex_regime net_gex_avg_5d net_gex_delta_1d spot_delta_1d".split()
_FLOW_COLUMNS = """
    unusual_flow_count position_build_count top_build_strike flow_signal volume_call_put_ratio
""".split()
_HISTORY_COLUMNS = "first_observed_date peak_spot trough_spot highs".split()
_MILESTONE_COLUMNS = """
    peak_spot trough_spot recovery_from_trough drawdown_from_peak range_position_pct
""".split()

_BRIEFING_POSITION_COLUMNS = """
    ticker position_id pull_date spot max_pain_strike max_pain_convergence_pct net_gex pc_ratio
    gex_regime net_gex_avg_5d net_gex_delta_1d gex_alert warrant_strike warrant_dte moneyness
    distance_to_strike_pct theta_regime intrinsic_total share_position_value total_position_value
""".split()
_BRIEFING_MTM_COLUMNS = """
    warrant_market_value daily_unrealized_pnl warrant_iv position_delta position_theta
    position_vega
""".split()
_BRIEFING_SIGNAL_COLUMNS = (
    "iv_atm iv_percentile_252d iv_regime iv_history_days flow_signal".split()
)
_TOP_GEX_COLUMNS = "strike expiry net_gex total_oi gex_rank".split()
_TOP_FLOW_COLUMNS = (
    "strike expiry option_type volume oi_delta_1d flow_pressure_label".split()
)
_EVENT_COLUMNS = "event_date event_type event_name impact".split()


def market_days(
    snapshot: DataFrame,
    trend: DataFrame,
    alerts: DataFrame,
    percentiles: DataFrame,
    flow: DataFrame,
) -> DataFrame:
    """Left-join all ticker-day summaries onto the snapshot, leaving nulls where unmatched.

    `snapshot` must contain each ticker's full history. Milestones are set only on its latest day.
    """
    latest_only = [
        when(col("is_latest"), col(name)).alias(name) for name in _HISTORY_COLUMNS
    ]
    ticker_days = with_spot_history(snapshot).select(*snapshot.columns, *latest_only)
    for summary in (
        trend.select(*TICKER_DAY, *_TREND_COLUMNS),
        alerts.select(*TICKER_DAY, col("alert_type").alias("gex_alert")),
        get_volatility_context(percentiles),
        flow.select(*TICKER_DAY, *_FLOW_COLUMNS),
    ):
        ticker_days = ticker_days.join(summary, TICKER_DAY, "left")
    return ticker_days


def dashboard(
    ticker_days: DataFrame, positions: DataFrame, marks: DataFrame
) -> DataFrame:
    """Build one row per `market_days` row and position, keeping days that have no position.

    The fan-out to positions happens once, at the end. Only their contracts' marks join afterwards.
    """
    holdings = with_marks(
        with_position_milestones(
            compute_position_values(ticker_days, positions, "left")
        ),
        marks,
    )
    milestones = {
        name: when(col("position_id").isNotNull(), col(name))
        for name in _MILESTONE_COLUMNS
    }
    renamed = holdings.withColumns(milestones).withColumnRenamed("dte", "warrant_dte")
    return renamed.select(*schemas.DASHBOARD.names)


def _collect_sorted_list(sort_column: str, fields: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(sort_column, struct(*fields).alias("item"))))[
        "item"
    ]


def build_briefing(
    latest_dashboard: DataFrame,
    top_gex: DataFrame,
    top_flow: DataFrame,
    events: DataFrame,
    converging_pct: float = 3,
) -> DataFrame:
    """Build one briefing per row of the dashboard's latest day.

    Adds top GEX, top flow and event arrays, plus dealer stance and max pain labels. The arrays
    are small by construction: two top-k reports and a few days of events. Mark-to-market columns
    are null unless the warrant has a positive mark.
    """
    gex_lists = top_gex.groupBy("ticker").agg(
        _collect_sorted_list("gex_rank", _TOP_GEX_COLUMNS).alias("gex")
    )
    flow_lists = top_flow.groupBy("ticker").agg(
        _collect_sorted_list("flow_rank", _TOP_FLOW_COLUMNS).alias("flow")
    )
    regime = col("gex_regime")
    stance_rules = {
        "stabilizing": regime.startswith("POSITIVE"),
        "amplifying": regime.startswith("NEGATIVE"),
    }
    max_pain_rules = {"converging": col("max_pain_convergence_pct") < converging_pct}
    has_mark = col("warrant_mark") > 0
    return (
        latest_dashboard.join(gex_lists, "ticker", "left")
        .join(flow_lists, "ticker", "left")
        .select(
            *_BRIEFING_POSITION_COLUMNS,
            *[when(has_mark, col(name)).alias(name) for name in _BRIEFING_MTM_COLUMNS],
            *_BRIEFING_SIGNAL_COLUMNS,
            coalesce("gex", array()).alias("top_gex"),
            coalesce("flow", array()).alias("top_flow"),
            events.agg(_collect_sorted_list("event_no", _EVENT_COLUMNS))
            .scalar()
            .alias("coming_events"),
            first_match(stance_rules, "neutral").alias("dealer_stance"),
            first_match(max_pain_rules, "diverging").alias("max_pain_verdict"),
        )
    )
