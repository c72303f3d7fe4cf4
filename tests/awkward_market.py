"""A small market, made up for the tests, in which every kind of odd row is common.

Values come from short lists, so that ties, zeros and exact thresholds occur by themselves.
"""

import random
from datetime import date, timedelta

from tests.builders import (
    timestamp_at,
    day,
    document,
    entry,
    position,
    quote,
    symbol,
    vendor_bar,
)

# First and last day offsets per ticker. The earliest offset precedes the start of the calendar.
HISTORIES = {"ABC": (-7, 39), "WXYZ": (0, 25), "É😀": (3, 17), "ONE": (10, 10)}
EXPIRIES = [date(2025, 1, 24), date(2025, 3, 7), date(2025, 6, 20), date(2028, 1, 21)]
STRIKES = [11, 20, 22.5, 99999.999]
SPOTS = [9.9, 11.55, 18.0, 20.0, 21.0, 21.25, 21.25, 24.5, 0.0, -3.0, 2100.0, None]
MAX_INT32 = 2**31 - 1


def _edge_case_symbols(ticker: str) -> list[str]:
    return [
        symbol(20, "C", EXPIRIES[1], "Z" * len(ticker)),
        symbol(20, "C", EXPIRIES[1], ticker + "1"),
        symbol(20, "X", EXPIRIES[0], ticker),
        symbol(21, "Ç", EXPIRIES[0], ticker),
        symbol(0, "P", EXPIRIES[1], ticker),
        f"{ticker}250230C00020000",
        f"{ticker}25 307C00020000",
        f"{ticker}250307C0002000D",
        f"{ticker}250307P+0020000",
        f"{ticker}250307P0002000\n",
        f"{ticker}٢٥٠٣٠٧C00020000",
        "",
    ]


def _random_chain_symbols(rng: random.Random, ticker: str) -> list[str]:
    valid_symbols = [
        symbol(strike, side, expiry, ticker)
        for expiry in EXPIRIES
        for strike in STRIKES
        for side in "CP"
    ]
    return [
        sym for sym in valid_symbols + _edge_case_symbols(ticker) if rng.random() < 0.6
    ]


def _random_quote_values(rng: random.Random) -> dict:
    return {
        "bid": rng.choice([None, 0.0, 0.5, 1.25, 4.0]),
        "ask": rng.choice([None, 0.0, 1.5, 3.0]),
        "last_trade_price": rng.choice([None, 0.0, 2.0]),
        "theo": rng.choice([None, 1.75]),
        "iv": rng.choice([None, 0.0, 0.25, 0.25, 0.375, 0.5, 0.75]),
        "open_interest": rng.choice([None, 0, -5, 100, 100, 200, 1000, 1000, 1100]),
        "volume": rng.choice([None, 0, 10, 499, 500, 500, MAX_INT32]),
        "gamma": rng.choice([None, 0.0, 0.03125, 0.0625, 0.0625]),
        "delta": rng.choice([None, -0.5, 0.25]),
        "theta": rng.choice([None, -0.125]),
        "vega": rng.choice([None, 0.5]),
    }


def _quotes(rng: random.Random) -> list[dict]:
    rows = []
    for ticker, (first_day, last_day) in HISTORIES.items():
        for day_offset in range(first_day, last_day + 1):
            if day(day_offset).weekday() > 4 or (
                first_day < day_offset < last_day and rng.random() < 0.2
            ):
                continue
            for hour in [21, 22, 27][: rng.choice([1, 1, 2, 3])]:
                spot = rng.choice(SPOTS)
                for sym in _random_chain_symbols(rng, ticker):
                    quote_values = _random_quote_values(rng)
                    if not quote_values["gamma"] and rng.random() < 0.2:
                        quote_values["open_interest"] = MAX_INT32
                    row = quote(
                        sym,
                        day_offset,
                        hour,
                        ticker=ticker,
                        underlying_close=spot,
                        **quote_values,
                    )
                    rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _documents(rng: random.Random) -> list[dict]:
    rows = []
    for ticker, (_, last_day) in {**HISTORIES, "NEW": (0, 20)}.items():
        for day_offset in (
            last_day - 7,
            last_day,
            last_day,
            last_day + 3,
            last_day + 3,
        ):
            symbols = [
                *_random_chain_symbols(rng, ticker),
                None,
                *_random_chain_symbols(rng, ticker)[:3],
            ]
            entries = [entry(sym, **_random_quote_values(rng)) for sym in symbols]
            entries[0].update(
                bid="n/a", bid_size=2.5, ask_size=3.5, volume=1e12, unknown=[1]
            )
            hour = rng.choice([20, 21, 21, 28.5])
            delay_hours = rng.choice([1, 26, 27])
            metadata = {
                "ticker": ticker,
                "landed_at": timestamp_at(day_offset, hour + delay_hours),
            }
            rows.append(
                document(len(rows), *entries, on=day_offset, hour=hour, **metadata)
            )
    # Deliberately malformed synthetic responses.
    valid_payload = rows[0]["payload"]
    malformed_payloads = [
        None,
        "",
        "<html>busy</html>",
        '{"error": 1}',
        valid_payload[:-1],
        valid_payload + "}",
        f"[{valid_payload}]",
    ]
    rows += [
        document(100 + i, on=40, payload=payload)
        for i, payload in enumerate(malformed_payloads)
    ]
    return [*rows, document(200, on=40), {**rows[1], "doc_id": 201}]


def _later_documents(rng: random.Random) -> list[dict]:
    """Generate a second batch of new dates, re-pulls and backfills, reusing first-batch IDs."""
    offsets_by_ticker = {
        "ABC": [*range(10), 42, 43, 60],
        "WXYZ": [28, 29],
        "NEW": [23],
        "NEWER": [44],
    }
    rows = []
    for ticker, offsets in offsets_by_ticker.items():
        for day_offset in offsets:
            entries = [
                entry(sym, **_random_quote_values(rng))
                for sym in _random_chain_symbols(rng, ticker)
            ]
            rows.append(
                document(len(rows), *entries, on=day_offset, hour=19, ticker=ticker)
            )
    # Deliberately malformed synthetic responses.
    for row in rows[1:10:3]:
        row["payload"] += ',"timestamp":"t"'
    return rows


def _bars(rng: random.Random) -> list[dict]:
    rows = []
    for ticker, first_day in {"ABC": -110, "GOLD": -40, "É😀": 20}.items():
        for pull_day in range(first_day, 40):
            for lag_days in rng.sample(range(8), 3):
                trade_day, prices = pull_day - lag_days, [
                    None,
                    598.5,
                    600.0,
                    600.0,
                    601.25,
                    603.0,
                    610.0,
                ]
                if ticker == "GOLD" and 0 < trade_day < 32:
                    prices = [600.0]
                row = vendor_bar(
                    trade_day,
                    pull_day,
                    ticker=ticker,
                    bar_ts=timestamp_at(trade_day, rng.choice([0, 23.9])),
                )
                row.update(
                    {
                        f"bar_{field}": rng.choice(prices)
                        for field in "open high low close".split()
                    }
                )
                row["bar_volume"] = rng.choice([None, 5, 2**40])
                row["lookback_days"] = [None, 2, 7][pull_day % 3]
                rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _positions() -> list[dict]:
    common_fields = {"warrant_expiry": EXPIRIES[1]}
    return [
        position("long", **common_fields),
        position("short", warrant_qty=-4, share_qty=0, **common_fields),
        position("edge", warrant_strike=11.0, **common_fields),
        position("free", warrant_strike=0.0, warrant_qty=None, **common_fields),
        position("past", ticker="WXYZ", warrant_expiry=day(0)),
        position(
            "blank",
            ticker="WXYZ",
            warrant_strike=None,
            warrant_expiry=None,
            share_qty=None,
        ),
        position("mistyped", ticker="abc"),
    ]


def _later_positions() -> list[dict]:
    """Return updated positions: one ticker is unchanged, one is removed and one is added."""
    new_position = position("past", ticker="É😀", warrant_expiry=EXPIRIES[1])
    return [*(row for row in _positions() if row["ticker"] != "WXYZ"), new_position]


def _external_metrics(rng: random.Random) -> list[dict]:
    return [
        {
            "observation_id": observation_id,
            "ticker": rng.choice(["ABC", "ABC", "GOLD", "NONE"]),
            "metric_date": day(rng.randrange(-6, 12)),
            "metric": rng.choice(
                ["max_pain", "pc_ratio", "daily_close", "Daily_Close"]
            ),
            "source_name": rng.choice(["site", "site", "other"]),
            "outside_value": rng.choice([None, 0.0, 1.0, 20.0, 22.5, 600.0, 600.6]),
            "received_at": timestamp_at(rng.randrange(2)),
        }
        for observation_id in range(500)
    ]


def _load_log(rng: random.Random) -> list[dict]:
    configs = [
        '{"ticker": "ABC"}',
        '{"a": {"ticker": "X"}}',
        '{"ticker": "AB',
        "[]",
        "{} x",
        None,
    ]
    return [
        {
            "job_id": f"job-{job_index}",
            "source_name": "feed",
            "target_table": rng.choice(["chain", "bars"]),
            "run_date": day(rng.randrange(12)),
            "started_at": rng.choice([None, timestamp_at(0), timestamp_at(1)]),
            "run_status": rng.choice(
                ["SUCCESS", "SKIPPED", "success", None, "FAILED", "RUNNING"]
            ),
            "rows_ingested": rng.choice([None, 7]),
            "run_duration_sec": rng.choice([None, None, 3, 10, 599, 600]),
            "error_message": rng.choice([None, "timed out"]),
            "config_json": rng.choice(configs),
        }
        for job_index in range(90)
    ]


def _records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    report_day = date(2026, 4, 23)
    return {
        "option_quotes": _quotes(rng),
        "chain_documents": _documents(rng),
        "vendor_bars": _bars(rng),
        "warrant_positions": _positions(),
        "outside_metrics": _external_metrics(rng),
        "ingestion_jobs": _load_log(rng),
        "later_chain_documents": _later_documents(rng),
        "later_warrant_positions": _later_positions(),
        "instruments": _records(
            "ticker asset_class min_rows max_rows min_price max_price",
            ("ABC", "equity", 26, 38, 18.0, 603.0),
            ("WXYZ", None, 30, None, None, 21.0),
        ),
        "market_holidays": _records(
            "holiday_date holiday_name early_close",
            (day(-5), 'New "Year", 元旦 ', None),
            (day(9), None, True),
            (day(12), "On a Saturday", True),
            (day(14), "Closed", False),
        ),
        "macro_events": _records(
            "event_date event_type event_name",
            (day(2), "FOMC", "Rates"),
            (day(2), "FOMC", "Rates"),
            (day(2), "CPI", "Two\nlines"),
            (day(11), "NFP", "Before a long weekend"),
            (day(14), "EARNINGS", "On a holiday"),
            (day(16), "fomc", ""),
            (day(17), None, None),
            *[
                (report_day + timedelta(offset), event_type, "")
                for offset in (-1, 0, 14, 15)
                for event_type in ("", None)
            ],
        ),
        "reconciliation_rules": _records(
            "rule_id metric source_name tolerance severity kind",
            (1, "max_pain", "site", 0.05, "warn", "relative"),
            (2, "max_pain", "other", 2.5, "error", "absolute"),
            (3, "pc_ratio", "site", 0.5, None, None),
            (4, "net_gex", "site", None, "error", "absolute"),
            (5, "daily_close", "site", 0.001, "warn", "relative"),
            (6, "unknown", "site", 1.0, "warn", "absolute"),
        ),
    }
