"""End-to-end query tests on a small synthetic market, with hand-calculated expected rows.

ABC lists a call at 20 and a put at 30 that expire on day 39. A fact row's gamma exposure is
gamma times open interest times spot squared, negated for puts:

    day   spot   call OI   put OI   net exposure
     0     20      100       50         1000
     1     10      300      400         -500      (the call was pulled twice)
     2     30      300      100         9000

One position holds that call. XYZ has a call at 20 on day 0 that expires on day 10, and a
long-dated one on day 10 itself, which is a holiday.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from strikemart.plans.briefing import EmptyDashboardError
from strikemart.queries.index import all_queries
from strikemart.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    EXPIRY,
    timestamp_at,
    day,
    document,
    entry,
    position,
    quote,
    symbol,
    collect_tuples,
    vendor_bar,
    write_inputs,
)

CALL, PUT = symbol(20), symbol(30, "P")
FAR = date(2028, 1, 21)
JANUARY = date(2025, 1, 1)
DOWN = "GEX_FLIP_NEGATIVE"
UP = "GEX_FLIP_POSITIVE"

# Per query: the columns to compare, followed by all expected rows sorted by those columns.
EXPECTED = {
    "dashboard": (
        "pull_date ticker position_id net_gex pc_ratio max_pain_strike gex_alert moneyness "
        "total_position_value daily_unrealized_pnl iv_history_days peak_spot range_position_pct",
        (day(0), "ABC", "p1", 1000, 0.5, 20, None, "ITM", 100, 20, None, None, None),
        (day(0), "XYZ", None, 500, 0, 20, None, None, None, None, 1, None, None),
        (day(1), "ABC", "p1", -500, 4 / 3, 30, DOWN, "OTM", 50, -10, None, None, None),
        (day(2), "ABC", "p1", 9000, 1 / 3, 20, UP, "ITM", 250, 100, None, 30, 100),
        (day(10), "XYZ", None, 1620, 0, 20, None, None, None, None, None, None, None),
    ),
    "daily_briefing": (
        "ticker pull_date warrant_market_value dealer_stance max_pain_verdict top_gex.strike "
        "top_flow.oi_delta_1d coming_events.event_type",
        (
            "ABC",
            day(2),
            110,
            "stabilizing",
            "diverging",
            [20, 30],
            [-300],
            ["CPI", "NFP"],
        ),
        ("XYZ", day(10), None, "stabilizing", "diverging", [20], [], ["CPI", "NFP"]),
    ),
    "position_pnl_attribution": (
        "pull_date days pnl delta_pnl theta_pnl vega_pnl unexplained_pnl",
        (day(1), 1, -10, -50, -1, 25, 16),
        (day(2), 1, 100, 50, -2, None, None),
    ),
    "position_lifecycle_history": (
        "pull_date first_atm_date first_itm_date peak_spot trough_spot_date time_remaining_pct",
        (day(0), day(0), None, 20, day(0), 100),
        (day(1), day(0), None, 20, day(1), 97.4),
        (day(2), day(0), day(2), 30, day(1), 94.9),
    ),
    "book_exposure": (
        "scope pull_date positions itm_positions warrant_market_value dollar_delta",
        *[
            (scope, day(n), 1, *metrics)
            for scope in ("book", "ticker")
            for n, metrics in enumerate([(1, 20, 100), (0, 10, 25), (1, 110, None)])
        ],
    ),
    "repull_changes": ("pull_date old_open_interest open_interest", (day(1), 250, 300)),
    "contract_lifecycle": (
        "ticker expiry strike days_seen first_traded_date total_volume peak_oi_date last_oi",
        ("ABC", None, None, 1, None, 0, day(2), 7),
        ("ABC", EXPIRY, 20, 3, day(1), 10, day(1), 300),
        ("ABC", EXPIRY, 30, 3, day(2), 600, day(1), 100),
        ("XYZ", day(10), 20, 1, None, 0, day(0), 100),
        ("XYZ", FAR, 20, 1, None, 0, day(10), 100),
    ),
    "calendar_roles": (
        "ticker pull_date trade_has_fomc expiry_is_trading_day trading_days_left",
        *[("ABC", day(n), n == 1, True, 28 - n) for n in (0, 0, 1, 1, 2, 2)],
        ("XYZ", day(0), False, False, 7),
        ("XYZ", day(10), False, None, None),
    ),
    "daily_spot": (
        "ticker spot spot_count",
        *[("ABC", spot, 1) for spot in (10, 20, 30)],
        *[("XYZ", spot, 1) for spot in (10, 18)],
    ),
    "daily_net_gex": (
        "net_gex top_gex_strike",
        *[(-500, 30), (500, 20), (1000, 20), (1620, 20), (9000, 20)],
    ),
    "max_pain_nearest": (
        "expiry pull_date max_pain_strike",
        (day(10), day(0), 20),
        *[(EXPIRY, day(n), strike) for n, strike in enumerate([20, 30, 20])],
        (FAR, day(10), 20),
    ),
    "top_oi_strikes": (
        "ticker pull_date top_oi_strike_1 top_oi_strike_2",
        *[("ABC", day(0), 20, 30), ("ABC", day(1), 30, 20), ("ABC", day(2), 20, 30)],
        *[("XYZ", day(0), 20, None), ("XYZ", day(10), 20, None)],
    ),
    "latest_rows": (
        "ticker open_interest",
        ("ABC", 7),
        ("ABC", 100),
        ("ABC", 300),
        ("XYZ", 100),
    ),
    "top_gex_strikes": (
        "ticker gex_rank net_gex",
        *[("ABC", 1, 13500), ("ABC", 2, -4500), ("XYZ", 1, 1620)],
    ),
    "oi_leaders": (
        "ticker oi_rank strike call_oi put_oi",
        *[("ABC", 1, 20, 300, 0), ("ABC", 2, 30, 0, 100), ("XYZ", 1, 20, 100, 0)],
    ),
    "series_counts": (
        "ticker series_rank series_type row_count",
        ("ABC", 1, "WARRANT", 6),
        *[("XYZ", 1, "LEAP", 1), ("XYZ", 2, "MONTHLY", 1)],
    ),
    "oi_totals": ("ticker put_oi call_oi", ("ABC", 550, 700), ("XYZ", 0, 200)),
    "symbol_profile": (
        "ticker symbol_length row_count undecoded_count",
        *[("ABC", None, 7, 1), ("ABC", 3, 1, 1), ("ABC", 18, 6, 0)],
        *[("XYZ", None, 2, 0), ("XYZ", 18, 2, 0)],
    ),
    "unparsed_symbols": ("symbol_rank option_symbol open_interest", (1, "odd", 7)),
    "upcoming_events": ("event_no event_type", (1, "CPI"), (2, "NFP")),
    "latest_gex_trend": (
        "ticker gex_regime net_gex_avg_5d history_rows",
        *[
            ("ABC", "POSITIVE_EXPANDING", 9500 / 3, 3),
            ("XYZ", "POSITIVE_STABLE", 1620, 2),
        ],
    ),
    "activity_rollup": (
        "ticker period_start days_observed contracts call_volume put_volume",
        *[("ABC", JANUARY, 3, 2, 10, 600)] * 3,
        *[("XYZ", JANUARY, 1, 1, 0, 0)] * 3,
    ),
    "approx_heavy_strikes": ("ticker strike", ("ABC", 20), ("ABC", 30)),
    "market_breadth": (
        "asset_class pull_date long_gamma short_gamma median_pc_ratio most_short_ticker",
        ("equity", day(0), 1, 0, 0.5, None),
        ("equity", day(1), 0, 1, 4 / 3, "ABC"),
        ("equity", day(2), 1, 0, 1 / 3, None),
        *[("unknown", day(n), 1, 0, 0, None) for n in (0, 10)],
    ),
    "gex_regime_spells": (
        "ticker end_date observations gex_regime next_regime",
        ("ABC", day(0), 1, "POSITIVE_STABLE", "NEGATIVE_EXPANDING"),
        ("ABC", day(1), 1, "NEGATIVE_EXPANDING", "POSITIVE_EXPANDING"),
        ("ABC", day(2), 1, "POSITIVE_EXPANDING", None),
        ("XYZ", day(10), 2, "POSITIVE_STABLE", None),
    ),
    "alert_outcomes": (
        "alert_type horizon pairs falls median_ratio median_abs_move",
        (DOWN, 1, 1, 0, 3, 2),
    ),
    "max_pain_at_expiry": (
        "ticker last_pull_date max_pain_strike spot_before spot_at_expiry converged",
        ("XYZ", day(0), 20, 10, 18, True),
    ),
    "event_iv_study": (
        "ticker event_type event_days mean_iv_before mean_iv_after iv_falls",
        ("ABC", "FOMC", 1, 0.5, 0.25, 1),
    ),
    "implied_vs_realized": (
        "pull_date iv_atm bar_date realized_vol vol_premium",
        (day(0), 0.4, None, None, None),
        (day(0), 0.5, day(-1), None, None),
        (day(1), 0.75, day(0), 0, 0.75),
        (day(2), 0.25, day(0), 0, 0.25),
    ),
    "bar_revisions": (
        "trade_date deliveries changed_fields stored_close latest_close",
        (day(0), 2, "close", 20, 21),
    ),
    "check_range": (
        "layer ticker row_date price row_count",
        ("facts", "ABC", day(2), 30, 2),
    ),
    "check_row_count": (
        "ticker pull_date row_count min_rows",
        *[("ABC", day(2), 3, 2), ("XYZ", day(0), 1, 500), ("XYZ", day(10), 1, 500)],
    ),
    "check_relationship": (
        "relation missing_date row_count",
        *[("bar_trade_date", date(2024, 12, n), 1) for n in range(17, 32)],
        ("fact_expiry", FAR, 1),
    ),
    "reconcile": (
        "ticker metric_date outside_value status",
        ("ABC", day(0), 22, "pass"),
        ("ABC", day(1), 32.5, "error"),
        ("ABC", day(2), None, "unavailable"),
        *[("XYZ", day(n), None, "unavailable") for n in (0, 10)],
    ),
    "ingestion_audit": (
        "doc_id run_status rows_ingested",
        *[(1, "SKIPPED", 0), (2, "SUCCESS", 2), (3, "SUCCESS", 0), (4, "FAILED", 0)],
    ),
    "load_retry_plan": (
        "ticker attempts last_job_id last_status",
        *[(None, 1, "e", "success"), ("XYZ", 2, "c", "RUNNING")],
    ),
    "load_health": (
        "runs succeeded failed running other_status rows_ingested median_duration_sec timed_out",
        (5, 1, 2, 1, 1, 9, 309.5, 1),
    ),
}
# Held expiries are excluded from the volatility benchmark, so these queries run without positions.
UNHELD = ("event_iv_study", "implied_vs_realized")


def quotes() -> list[dict]:
    def make_abc_quote(option_symbol, day_offset, open_interest, **overrides):
        spot = [20, 10, 30][day_offset]
        return quote(
            option_symbol,
            day_offset,
            open_interest=open_interest,
            underlying_close=spot,
            **overrides,
        )

    return [
        make_abc_quote(CALL, 0, 100, theo=2, iv=0.5, delta=0.5, theta=-0.1, vega=0.1),
        make_abc_quote(CALL, 1, 250, hour=15),
        make_abc_quote(
            CALL, 1, 300, theo=1, iv=0.75, delta=0.25, theta=-0.2, volume=10
        ),
        make_abc_quote(CALL, 2, 300, theo=11, iv=0.25),
        make_abc_quote(PUT, 0, 50),
        make_abc_quote(PUT, 1, 400),
        make_abc_quote(PUT, 2, 100, volume=600),
        make_abc_quote("odd", 2, 7),
        quote(symbol(expiry=day(10)), 0, ticker="XYZ", underlying_close=10, iv=0.4),
        quote(symbol(expiry=FAR), 10, ticker="XYZ", underlying_close=18),
    ]


def make_records(defaults: dict, columns: str, *rows: tuple) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def build_input_tables() -> dict[str, list[dict]]:
    reconciliation_key = {"metric": "max_pain", "source_name": "site"}
    return {
        "option_quotes": quotes(),
        "chain_documents": [
            document(1, entry(), on=1),
            document(2, entry(), entry(), entry(PUT), entry(None), on=2),
            document(3, ticker="NEW"),
            document(4, on=1, payload=None),
        ],
        "vendor_bars": [
            *(vendor_bar(n, n + 1, 20) for n in range(-20, 1)),
            vendor_bar(0, 2, 21),
        ],
        "market_holidays": [{"holiday_date": day(10)}],
        "macro_events": make_records(
            {},
            "event_date event_type",
            (day(1), "FOMC"),
            (date(2026, 4, 22), "BROKER"),
            (date(2026, 4, 23), "CPI"),
            (date(2026, 5, 7), "NFP"),
            (date(2026, 5, 8), "BROKER"),
        ),
        "instruments": make_records(
            {"ticker": "ABC", "asset_class": "equity"},
            "min_rows max_rows min_price max_price",
            (2, 2, 10, 29.99),
        ),
        "reconciliation_rules": make_records(
            reconciliation_key,
            "rule_id tolerance kind severity",
            (1, 2, "absolute", "error"),
        ),
        "outside_metrics": make_records(
            {**reconciliation_key, "ticker": "ABC", "received_at": timestamp_at(3)},
            "observation_id metric_date outside_value",
            *[(1, day(0), 99), (2, day(0), 22), (3, day(0), None), (4, day(1), 32.5)],
        ),
        "ingestion_jobs": make_records(
            {"source_name": "feed", "target_table": "chain", "run_date": day(0)},
            "job_id config_json run_status run_duration_sec rows_ingested started_at",
            ("a", '{"ticker": "ABC"}', "FAILED", 600, 5),
            ("b", '{"ticker": "ABC"}', "SUCCESS", 10, 9),
            ("c", '{"ticker": "XYZ"}', "RUNNING", None, None, timestamp_at(0)),
            ("d", '{"ticker": "XYZ"}', "FAILED", 599),
            ("e", None, "success", 20, 1),
        ),
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently, since each is too small to keep the cores busy."""
    with_positions_dir, without_positions_dir = (
        write_inputs(
            tmp_path_factory.mktemp("worked"),
            warrant_positions=positions,
            **build_input_tables(),
        )
        for positions in ([position()], [])
    )

    def run_query(name):
        result_df = all_queries()[name](
            spark, without_positions_dir if name in UNHELD else with_positions_dir
        )
        return collect_tuples(
            spark.createDataFrame(result_df.toArrow()).coalesce(1), EXPECTED[name][0]
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(map(pytest.approx, row)) for row in EXPECTED[name][1:]
    ]


def test_daily_briefing_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(EmptyDashboardError):
        input_dir = write_inputs(tmp_path, **dict.fromkeys(INPUT_SCHEMAS, []))
        all_queries()["daily_briefing"](spark, input_dir)
