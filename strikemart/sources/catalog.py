"""Specifications of the tables written by the batch jobs.

Tables that are updated day by day are partitioned by day. The others are partitioned by month to
avoid small files. Tables that grow with contracts or positions are also bucketed by ticker, so a
change to one ticker rewrites only its bucket. Ingested tables use atomic commits and need no
bucketing, because a load writes only its own rows.
"""

from strikemart import schemas
from strikemart.schemas import BAR_DAY, CONTRACT_DAY, DELIVERY, POSITION_DAY, TICKER_DAY
from strikemart.sources.tables import Partitioning, TableSpec

PULL_DAY = Partitioning("pull_date")
PULL_MONTH = Partitioning("pull_date", monthly=True)
TRADE_MONTH = Partitioning("trade_date", monthly=True)
RUN_MONTH = Partitioning("run_date", monthly=True)
# Bucket counts are sized for a single machine. For a cluster, see `tables.BUCKETS_SETTING`.
DAY_BUCKETS = Partitioning("pull_date", buckets=2)
MONTH_BUCKETS = Partitioning("pull_date", monthly=True, buckets=4)

_PROVENANCE = ["pull_date", "ticker", "provider"]

# Shared by both marts

HOLIDAYS = TableSpec("market_holidays", schemas.HOLIDAYS, ["holiday_date"])
EVENTS = TableSpec("macro_events", schemas.EVENTS)
UNKNOWN_EVENT_TYPES = TableSpec(
    "unknown_event_types", schemas.UNKNOWN_VALUES, ["bad_value"]
)
CALENDAR = TableSpec("calendar", schemas.CALENDAR, ["date_key"])
LOAD_LOG = TableSpec("ingestion_jobs", schemas.LOAD_LOG, ["job_id"], RUN_MONTH)
SCORECARD = TableSpec("quality_scorecard", schemas.SCORECARD, ["mart", "control_class"])
CATALOG_TABLES = TableSpec("catalog_tables", schemas.CATALOG_TABLES, ["table_name"])
CATALOG_COLUMNS = TableSpec(
    "catalog_columns", schemas.CATALOG_COLUMNS, ["table_name", "column_name"]
)

# Options mart

QUOTES = TableSpec(
    "option_quotes", schemas.QUOTES, (), PULL_MONTH, required=_PROVENANCE
)
CHAIN = TableSpec(
    "chain", schemas.STORED_CHAIN, CONTRACT_DAY, PULL_DAY, _PROVENANCE, atomic=True
)
REJECTED_DOCUMENTS = TableSpec(
    "rejected_documents", schemas.DOCUMENTS, DELIVERY, PULL_MONTH
)
CONTRACT_FACTS = TableSpec(
    "contract_facts", schemas.CONTRACT_FACTS, CONTRACT_DAY, DAY_BUCKETS
)
STRIKE_GEX = TableSpec(
    "strike_gex", schemas.STRIKE_GEX, [*TICKER_DAY, "strike", "expiry"], MONTH_BUCKETS
)
DAILY_SNAPSHOT = TableSpec(
    "daily_snapshot", schemas.DAILY_SNAPSHOT, TICKER_DAY, PULL_DAY
)
GEX_TREND = TableSpec("gex_trend", schemas.GEX_TREND, TICKER_DAY, PULL_MONTH)
GEX_FLIP_ALERT = TableSpec(
    "gex_flip_alert", schemas.GEX_FLIP_ALERT, TICKER_DAY, PULL_MONTH
)
ATM_IV = TableSpec("atm_iv", schemas.ATM_IV, [*TICKER_DAY, "expiry_bucket"], PULL_MONTH)
IV_PERCENTILE = TableSpec(
    "iv_percentile", schemas.IV_PERCENTILE, [*TICKER_DAY, "expiry_bucket"], PULL_MONTH
)
FLOW_PRESSURE = TableSpec(
    "flow_pressure", schemas.FLOW_PRESSURE, CONTRACT_DAY, MONTH_BUCKETS
)
FLOW_SUMMARY = TableSpec("flow_summary", schemas.FLOW_SUMMARY, TICKER_DAY, PULL_MONTH)
POSITION_MONITOR = TableSpec(
    "position_monitor", schemas.POSITION_MONITOR, POSITION_DAY, MONTH_BUCKETS
)
POSITION_MTM = TableSpec(
    "position_mtm", schemas.POSITION_MTM, POSITION_DAY, MONTH_BUCKETS
)
POSITION_LIFECYCLE = TableSpec(
    "position_lifecycle", schemas.POSITION_LIFECYCLE, ["position_id"]
)
DASHBOARD = TableSpec(
    "dashboard", schemas.DASHBOARD, [*TICKER_DAY, "position_id"], MONTH_BUCKETS
)
OPTIONS_TESTS = TableSpec("options_test_results", schemas.TEST_RESULTS, ["test_name"])
AUDIT_RESULTS = TableSpec(
    "audit_results", schemas.AUDIT_RESULTS, ["table_name", "test_name"]
)
BACKFILL_OUTCOMES = TableSpec(
    "backfill_outcomes",
    schemas.BACKFILL_OUTCOMES,
    [*CONTRACT_DAY, "doc_id", "pull_ts_utc"],
    PULL_MONTH,
)
RESTATED_DAYS = TableSpec(
    "restated_days", schemas.RESTATED_DAYS, ["refresh_id", *TICKER_DAY], PULL_MONTH
)
SPOT_FALLBACKS = TableSpec("spot_fallbacks", schemas.SPOT_FALLBACKS, TICKER_DAY)
SPOT_REPAIRS = TableSpec("spot_repairs", schemas.SPOT_REPAIRS, TICKER_DAY)

# Options mart state tables, which let incremental runs read only changed data

LOADED_DOCUMENTS = TableSpec(
    "loaded_documents", schemas.DELIVERIES, DELIVERY, PULL_MONTH, atomic=True
)
HIGH_WATER_MARKS = TableSpec("high_water_marks", schemas.HIGH_WATER_MARKS, ["ticker"])
LATEST_DAYS = TableSpec("latest_days", schemas.LATEST_DAYS, ["ticker"])
STALE_DAYS = TableSpec("stale_days", schemas.STALE_DAYS)
VALUED_POSITIONS = TableSpec("valued_positions", schemas.POSITIONS, ["position_id"])
MONTH_END_FACTS = TableSpec(
    "month_end_facts", schemas.MONTH_END_FACTS, CONTRACT_DAY, MONTH_BUCKETS
)
PULL_FINDINGS = TableSpec("pull_findings", schemas.PULL_FINDINGS, (), PULL_MONTH)

# Bar mart

BARS = TableSpec(
    "bars", schemas.BARS, BAR_DAY, TRADE_MONTH, [*BAR_DAY, "provider"], atomic=True
)
BAR_FACTS = TableSpec("bar_facts", schemas.BAR_FACTS, BAR_DAY, TRADE_MONTH)
BAR_REGIME = TableSpec("bar_regime", schemas.BAR_REGIME, BAR_DAY, TRADE_MONTH)
BAR_TESTS = TableSpec("bar_test_results", schemas.TEST_RESULTS, ["test_name"])

ALL = [spec for spec in list(globals().values()) if isinstance(spec, TableSpec)]


def get_table_spec(name: str) -> TableSpec:
    return next(spec for spec in ALL if spec.name == name)
