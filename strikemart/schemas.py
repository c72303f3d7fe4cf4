"""Schemas and common key columns for the inputs and layers of both marts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICKER_DAY = ["pull_date", "ticker"]
CONTRACT = ["ticker", "option_symbol"]
CONTRACT_DAY = ["pull_date", "ticker", "option_symbol"]
POSITION_DAY = ["position_id", "pull_date"]
BAR_DAY = ["ticker", "trade_date"]
# Document IDs may restart with each batch, so a delivery needs a composite key.
DELIVERY = ["doc_id", "ticker", "provider", "pull_date", "pull_ts_utc", "landed_at"]

_TYPES = {
    "array<string>": ArrayType(StringType()),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def parse_schema(ddl: str, after: StructType | None = None) -> StructType:
    """Parse "name type, ..." DDL into a flat schema. Unlike `fromDDL`, this needs no session."""
    column_defs = (column_def.split() for column_def in ddl.split(","))
    fields = [StructField(name, _TYPES[type_name]) for name, type_name in column_defs]
    return StructType([*(after or []), *fields])


def select_fields(schema: StructType, names: str) -> StructType:
    """Return a schema with the fields in whitespace-separated `names`, in the order given."""
    return StructType([schema[name] for name in names.split()])


# Landed inputs

QUOTES = parse_schema("""
    pull_date date, ticker string, provider string, pull_ts_utc timestamp, option_symbol string,
    bid double, bid_size int, ask double, ask_size int, iv double, open_interest int, volume int,
    delta double, gamma double, theta double, vega double, rho double, theo double,
    price_change double, opt_open double, opt_high double, opt_low double, tick string,
    last_trade_price double, last_trade_time string, percent_change double,
    prev_day_close double, underlying_close double, vendor_timestamp string
""")
DOCUMENTS = parse_schema("""
    doc_id bigint, ticker string, provider string, pull_date date, pull_ts_utc timestamp,
    landed_at timestamp, payload string
""")
VENDOR_BARS = parse_schema("""
    ticker string, provider string, source_symbol string, pull_ts_utc timestamp,
    lookback_days int, bar_ts timestamp, bar_open double, bar_high double, bar_low double,
    bar_close double, bar_volume bigint
""")
POSITIONS = parse_schema("""
    position_id string, ticker string, warrant_strike double, warrant_qty int,
    warrant_expiry date, share_qty int
""")
INSTRUMENTS = parse_schema("""
    ticker string, instrument_name string, asset_class string, min_rows int, max_rows int,
    min_price double, max_price double
""")
EXTERNAL_METRICS = parse_schema("""
    observation_id bigint, ticker string, metric_date date, metric string, source_name string,
    outside_value double, received_at timestamp
""")
LOAD_LOG = parse_schema("""
    job_id string, source_name string, target_table string, run_date date, started_at timestamp,
    completed_at timestamp, run_status string, rows_ingested bigint, run_duration_sec int,
    error_message string, config_json string, triggered_by string
""")
HOLIDAYS = parse_schema("""
    holiday_date date, exchange_code string, holiday_name string, early_close boolean
""")
EVENTS = parse_schema("""
    event_date date, event_type string, event_name string, impact string, source_name string
""")
RECONCILIATION_RULES = parse_schema("""
    rule_id bigint, metric string, source_name string, tolerance double, severity string,
    kind string
""")

# Shared by both marts

CALENDAR = parse_schema("""
    date_key date, dow int, is_trading_day boolean, is_holiday boolean, is_early_close boolean,
    holiday_name string, has_fomc boolean, has_nfp boolean, has_cpi boolean,
    has_earnings boolean, week_of_year int, month int, quarter int, year int
""")
UNKNOWN_VALUES = parse_schema("column_name string, bad_value string, row_count bigint")
TEST_RESULTS = parse_schema("test_name string, failures bigint, status string")
SCORECARD = parse_schema(
    "mart string, control_class string, violations bigint, status string"
)
CATALOG_TABLES = parse_schema("""
    table_name string, folder string, key_columns array<string>, partitioned_by array<string>,
    built_from array<string>
""")
CATALOG_COLUMNS = parse_schema("""
    table_name string, column_name string, data_type string, row_count bigint, null_count bigint,
    distinct_count bigint, min_number double, max_number double, min_date date, max_date date
""")

# Options mart

CHAIN = parse_schema("expiry date, option_type string, strike double", after=QUOTES)
STORED_CHAIN = parse_schema("doc_id bigint", after=CHAIN)
DELIVERIES = select_fields(DOCUMENTS, " ".join(DELIVERY))
HIGH_WATER_MARKS = parse_schema("ticker string, pull_date date")
LATEST_DAYS = parse_schema("ticker string, pull_date date, flow_date date")
SPOT_FALLBACKS = parse_schema(
    "pull_date date, ticker string, fallback_spot double, provider string"
)
SPOT_REPAIRS = parse_schema("""
    pull_date date, ticker string, quotes_without_spot bigint, fallback_spot double, status string,
    old_facts bigint, new_facts bigint, spot double, net_gex double, max_pain_strike double,
    pc_ratio double
""")
STALE_DAYS = parse_schema("reader string, pull_date date, ticker string")
BACKFILL_OUTCOMES = parse_schema("""
    pull_date date, ticker string, option_symbol string, doc_id bigint, outcome string,
    old_pull_ts_utc timestamp, old_open_interest int, pull_ts_utc timestamp, open_interest int
""")
RESTATED_DAYS = parse_schema("""
    refresh_id string, pull_date date, ticker string, old_facts bigint, new_facts bigint,
    old_spot double, new_spot double, old_net_gex double, new_net_gex double,
    old_max_pain_strike double, new_max_pain_strike double, old_pc_ratio double,
    new_pc_ratio double
""")
PULL_FINDINGS = parse_schema("""
    pull_date date, ticker string, finding string, price double, row_count bigint
""")
AUDIT_RESULTS = parse_schema(
    "table_name string, test_name string, failures bigint, status string"
)
CONTRACT_FACTS = parse_schema("""
    pull_date date, ticker string, expiry date, strike double, option_type string,
    option_symbol string, bid double, ask double, mid_price double, last_trade_price double,
    volume int, open_interest int, implied_vol double, delta double, gamma double, theta double,
    vega double, rho double, theo double, dte int, spot double, gex_contribution double,
    series_type string, provider string, pull_ts_utc timestamp, vendor_timestamp string
""")
MONTH_END_FACTS = select_fields(
    CONTRACT_FACTS,
    """pull_date ticker option_symbol expiry strike option_type open_interest mid_price theo
    last_trade_price""",
)
STRIKE_GEX = parse_schema("""
    pull_date date, ticker string, strike double, expiry date, dte int, series_type string,
    call_gex double, put_gex double, net_gex double, total_oi bigint, avg_iv double, gex_rank int
""")
DAILY_TOTALS = parse_schema("""
    pull_date date, ticker string, contracts bigint, spot double, net_gex double,
    call_oi bigint, put_oi bigint, pc_ratio double
""")
DAILY_SNAPSHOT = parse_schema("""
    pull_date date, ticker string, spot double, max_pain_strike double,
    max_pain_convergence_pct double, net_gex double, top_gex_strike double, pc_ratio double,
    top_oi_strike_1 double, top_oi_strike_2 double, top_oi_strike_3 double
""")
GEX_TREND = parse_schema("""
    pull_date date, ticker string, spot double, net_gex double, max_pain_strike double,
    pc_ratio double, net_gex_avg_5d double, spot_avg_5d double, pc_ratio_avg_5d double,
    net_gex_delta_1d double, spot_delta_1d double, gex_regime string,
    max_pain_distance_pct double, trailing_days bigint
""")
GEX_FLIP_ALERT = parse_schema("""
    pull_date date, ticker string, spot double, net_gex double, prev_net_gex double,
    gex_regime string, prev_gex_regime string, net_gex_delta_1d double,
    max_pain_distance_pct double, alert_type string
""")
ATM_IV = parse_schema("""
    pull_date date, ticker string, expiry_bucket string, option_symbol string, dte int,
    spot double, iv_atm double, atm_strike double
""")
IV_PERCENTILE = parse_schema("""
    pull_date date, ticker string, expiry_bucket string, spot double, iv_atm double,
    atm_strike double, history_days bigint, iv_percentile_252d double, iv_avg_trailing double,
    iv_min_trailing double, iv_max_trailing double, iv_regime string
""")
FLOW_PRESSURE = parse_schema("""
    pull_date date, ticker string, option_symbol string, expiry date, strike double,
    option_type string, spot double, dte int, series_type string, volume int, open_interest int,
    oi_delta_1d bigint, delta_weighted_volume double, gamma_weighted_volume double,
    flow_pressure_label string
""")
FLOW_SUMMARY = parse_schema("""
    pull_date date, ticker string, total_contracts bigint, total_volume bigint,
    call_volume bigint, put_volume bigint, volume_call_put_ratio double,
    unusual_flow_count bigint, unusual_flow_volume bigint, unusual_delta_volume double,
    position_build_count bigint, position_build_oi_delta bigint, top_build_strike double,
    flow_signal string
""")
POSITION_MONITOR = parse_schema("""
    position_id string, pull_date date, ticker string, spot double, warrant_strike double,
    warrant_qty int, warrant_expiry date, dte int, intrinsic_total double, moneyness_pct double,
    distance_to_strike_pct double, moneyness string, theta_regime string,
    share_position_value double, total_position_value double, iv_atm double,
    iv_percentile_252d double, iv_regime string, iv_history_days bigint
""")
POSITION_MTM = parse_schema("""
    position_id string, pull_date date, ticker string, spot double, warrant_strike double,
    warrant_expiry date, dte int, warrant_mark double, warrant_market_value double,
    prior_market_value double, daily_unrealized_pnl double, implied_vol double, delta double,
    theta double, vega double, position_delta double, position_theta double, position_vega double
""")
POSITION_LIFECYCLE = parse_schema("""
    position_id string, ticker string, pull_date date, spot double, warrant_strike double,
    warrant_expiry date, dte int, intrinsic_total double, moneyness string, theta_regime string,
    first_observed_date date, first_atm_date date, first_itm_date date, peak_spot_date date,
    peak_spot double, trough_spot_date date, trough_spot double, total_observations bigint,
    recovery_from_trough double, drawdown_from_peak double, range_position_pct double,
    time_remaining_pct double
""")
DASHBOARD = parse_schema("""
    pull_date date, ticker string, position_id string, spot double, max_pain_strike double,
    max_pain_convergence_pct double, net_gex double, top_gex_strike double, gex_regime string,
    net_gex_avg_5d double, net_gex_delta_1d double, spot_delta_1d double, gex_alert string,
    pc_ratio double, top_oi_strike_1 double, top_oi_strike_2 double, top_oi_strike_3 double,
    warrant_strike double, warrant_qty int, warrant_dte int, intrinsic_total double,
    moneyness string, theta_regime string, distance_to_strike_pct double,
    share_position_value double, total_position_value double, warrant_mark double,
    warrant_market_value double, daily_unrealized_pnl double, warrant_iv double,
    position_delta double, position_theta double, position_vega double, iv_atm double,
    iv_percentile_252d double, iv_regime string, iv_history_days bigint,
    unusual_flow_count bigint, position_build_count bigint, top_build_strike double,
    flow_signal string, volume_call_put_ratio double, peak_spot double, trough_spot double,
    recovery_from_trough double, drawdown_from_peak double, range_position_pct double,
    time_remaining_pct double
""")

# Bar mart

BARS = parse_schema("""
    ticker string, trade_date date, provider string, source_symbol string, open double,
    high double, low double, close double, volume bigint, pull_ts_utc timestamp
""")
BAR_DELIVERIES = parse_schema("bar_ts timestamp", after=BARS)
BAR_FACTS = parse_schema("""
    ticker string, trade_date date, open double, high double, low double, close double,
    volume bigint, tr double, atr14 double
""")
BAR_REGIME = parse_schema("""
    ticker string, trade_date date, close double, atr14 double, adx14 double,
    atr_percentile_60d double, regime string
""")
