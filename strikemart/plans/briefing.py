"""Read the daily briefing, or any table's latest days, from a built options mart."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikemart.operators.calendar import upcoming_events
from strikemart.operators.dashboard import build_briefing
from strikemart.operators.reports import top_flow_alerts, top_gex_strikes
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.tables import Table, TableSpec

_BRIEFING_TABLES = (catalog.DASHBOARD, catalog.STRIKE_GEX, catalog.FLOW_PRESSURE)
_FLOW_TABLES = (catalog.FLOW_PRESSURE, catalog.FLOW_SUMMARY)


class EmptyDashboardError(RuntimeError):
    """Raised when the mart has not been built or has no days to report on."""


def read_latest(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """Read a layer's rows for each ticker's latest fact date, or latest flow date for flow tables.

    The daily run stores these dates in a table with one row per ticker. They are used for
    partition pruning, so no other partition is listed or opened.
    """
    date_col = col("flow_date" if spec in _FLOW_TABLES else "pull_date").alias(
        "pull_date"
    )
    latest_days = (
        Table(spark, target, catalog.LATEST_DAYS)
        .read()
        .select("ticker", date_col)
        .dropna()
    )
    return Table(spark, target, spec).read_matching(latest_days)


def read_briefing(spark: SparkSession, target: str, as_of: date) -> DataFrame:
    """Return one briefing per position, with events from `as_of` on. Does not modify the mart."""
    read_fns = [partial(read_latest, spark, target, spec) for spec in _BRIEFING_TABLES]
    dashboard, strikes, flow = run_concurrently(spark, *read_fns)
    if dashboard.isEmpty():
        raise EmptyDashboardError(
            f"no dashboard rows in {target}; build the options mart first"
        )
    events = upcoming_events(Table(spark, target, catalog.EVENTS).read(), as_of)
    return build_briefing(
        dashboard, top_gex_strikes(strikes), top_flow_alerts(flow), events
    )
