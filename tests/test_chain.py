"""Tests for building contract facts from documents and raw pulls, with hand-computed results."""

import json
from datetime import date

import pytest

from strikemart import schemas
from strikemart.operators.chain import build_daily_chain, occ_decode
from strikemart.operators.contracts import contract_facts, filter_recent_quotes
from strikemart.operators.documents import (
    chain_flatten,
    count_document_entries,
    summarise_hourly_ingestion,
    parse_entries,
    get_malformed_documents,
    with_pull_hour,
)
from strikemart.operators.load_log import ingestion_audit, load_retry_plan
from tests.builders import (
    day,
    document,
    entry,
    make_df,
    position,
    quote,
    symbol,
    collect_tuples,
    values,
)


def facts_from_quotes(spark, *quotes, positions=()):
    chain = build_daily_chain(make_df(spark, schemas.QUOTES, list(quotes)))
    return contract_facts(chain, make_df(spark, schemas.POSITIONS, list(positions)))


def test_occ_symbol_fields_are_decoded_independently(spark):
    expiry = date(2026, 3, 20)
    expected = {
        "ABC260320C00026500": (expiry, "call", 26.5),
        "XY😀260320P99999999": (expiry, "put", 99999.999),
        "ABC1260320C00026500": (None, None, None),
        "ABC260230P00026500": (None, "put", 26.5),
        "ABC261301P00026500": (None, "put", 26.5),
        "ABC260300P00026500": (None, "put", 26.5),
        "ABC280229P00026500": (date(2028, 2, 29), "put", 26.5),
        "ABC260320c00026500": (expiry, None, 26.5),
        "ABC260320C0002650D": (expiry, "call", None),
        "ABC260320C-0026500": (expiry, "call", None),
        "ABC260320C 0026500": (expiry, "call", None),
    }
    decoded = occ_decode(
        make_df(spark, schemas.QUOTES, [quote(occ_symbol) for occ_symbol in expected])
    )
    rows = collect_tuples(decoded, "option_symbol expiry option_type strike")
    assert {occ_symbol: tuple(fields) for occ_symbol, *fields in rows} == expected


def test_facts_require_open_interest_and_more_than_seven_days_to_expiry(spark):
    facts = facts_from_quotes(
        spark,
        quote(symbol(1, expiry=day(7))),
        quote(symbol(2, expiry=day(8))),
        quote(symbol(3, expiry=day(8)), open_interest=0),
        quote(symbol(4), underlying_close=None),
    )
    assert collect_tuples(facts, "strike dte") == [(2, 8)]


def test_superseded_quote_is_not_used_when_latest_is_filtered_out(spark):
    assert facts_from_quotes(
        spark, quote(), quote(hour=22, open_interest=None)
    ).isEmpty()


def test_exposure_is_signed_by_option_type_and_zero_without_gamma(spark):
    quotes = [quote(symbol(1, side), open_interest=200) for side in "CPX"]
    facts = facts_from_quotes(spark, *quotes, quote(symbol(2), gamma=None))
    exposures = values(facts, "gex_contribution", by="strike option_symbol")
    assert exposures == pytest.approx([4000, -4000, -4000, 0])


def test_mid_price_falls_back_to_last_trade_in_one_sided_market(spark):
    quotes = [quote(symbol(bid), bid=bid, ask=2, last_trade_price=9) for bid in (0, 1)]
    assert values(facts_from_quotes(spark, *quotes), "mid_price", by="bid") == [9, 1.5]


def test_positions_set_series_type_without_duplicating_rows(spark):
    quotes = [quote(symbol(expiry=day(dte))) for dte in (365, 366, 400)]
    positions = [
        position(name, warrant_expiry=day(400), warrant_strike=1.0) for name in "ab"
    ]
    facts = facts_from_quotes(spark, *quotes, positions=positions)
    assert values(facts, "series_type", by="dte") == ["MONTHLY", "LEAP", "WARRANT"]


def test_recent_quotes_lookback_extends_past_possibly_superseded_days(spark):
    withdrawn = [quote(on=9), quote(on=9, hour=22, open_interest=0)]
    withdrawn_only = [{**row, "ticker": "XYZ"} for row in withdrawn]
    history = [quote(on=0), quote(on=3), quote(on=4), *withdrawn, *withdrawn_only]
    recent_quotes = filter_recent_quotes(
        make_df(spark, schemas.QUOTES, history), lookback_days=1
    )
    expected = [("ABC", day(n)) for n in (3, 4, 9, 9)] + [("XYZ", day(9))] * 2
    assert collect_tuples(recent_quotes, "ticker pull_date") == expected


def test_malformed_entry_or_field_does_not_affect_others(spark):
    entries = [
        entry("a", "n/a", bid=1),
        5,
        None,
        entry(None),
        entry("b", 12.0, bid={"x": 1}),
        [1],
    ]
    flattened = chain_flatten(
        make_df(spark, schemas.DOCUMENTS, [document(1, *entries)])
    )
    rows = collect_tuples(
        flattened, "entry_no option_symbol open_interest bid underlying_close"
    )
    assert rows == [(0, "a", None, 1, 20), (4, "b", 12, None, 20)]


def test_non_numeric_and_overflowing_values_parse_as_null(spark):
    entries = [
        entry("a", value, bid=value)
        for value in ("NaN", "Infinity", "12d", "", True, 10**400)
    ]
    flattened = chain_flatten(
        make_df(spark, schemas.DOCUMENTS, [document(1, *entries)])
    )
    assert (
        collect_tuples(flattened, "open_interest bid gamma") == [(None, None, 0.05)] * 6
    )


def test_document_truncated_at_any_offset_is_malformed(spark):
    # Synthetic payloads, deliberately corrupted.
    valid_payload = json.dumps(
        {"data": {"options": [{"option": "a"}]}, "timestamp": "t"}, indent=1
    )
    malformed = [valid_payload[:length] for length in range(len(valid_payload))]
    malformed += [
        None,
        valid_payload + valid_payload,
        valid_payload + "}",
        valid_payload.replace('"', "'"),
        '{"data":{"options":{}}}',
    ]
    rows = [
        document(n, payload=text) for n, text in enumerate([valid_payload, *malformed])
    ]
    documents = make_df(spark, schemas.DOCUMENTS, rows)

    assert values(chain_flatten(documents), "doc_id") == [0]
    assert (
        values(
            get_malformed_documents(parse_entries(documents)), "payload", by="doc_id"
        )
        == malformed
    )
    assert values(count_document_entries(documents), "entries", by="doc_id") == [1] + [
        None
    ] * len(malformed)


def test_rejects_trailing_content_after_json_object(spark):
    # Synthetic payloads, deliberately corrupted.
    valid_payload = '{"data":{"close":1,"options":[{"option":"a","bid":1}]}}'
    suffixes = [
        ',"timestamp":"t"',
        ',"end":true}<html>',
        ",",
        ",{}",
        ",{}]}",
        '],"x":[1',
        "]}",
    ]
    rows = [
        document(n, payload=valid_payload + suffix)
        for n, suffix in enumerate([" \n", *suffixes])
    ]
    documents = make_df(spark, schemas.DOCUMENTS, rows)

    assert values(chain_flatten(documents), "doc_id") == [0]
    assert values(get_malformed_documents(parse_entries(documents)), "doc_id") == list(
        range(1, 8)
    )
    audit = ingestion_audit(documents, make_df(spark, schemas.QUOTES, []))
    assert values(audit, "run_status", by="doc_id") == ["SUCCESS"] + ["FAILED"] * 7
    assert values(
        summarise_hourly_ingestion(with_pull_hour(count_document_entries(documents))),
        "unreadable",
    ) == [7]


def test_json_strings_are_not_coerced_to_contracts_or_numbers(spark):
    entries = [json.dumps(entry("quoted")), entry('a"b', bid="1.5")]
    payload = json.dumps({"data": {"close": "1.5", "options": entries}})
    documents = make_df(spark, schemas.DOCUMENTS, [document(1, payload=payload)])
    rows = collect_tuples(
        chain_flatten(documents), "entry_no option_symbol bid underlying_close"
    )
    assert rows == [(1, 'a"b', None, None)]
    assert values(count_document_entries(documents), "entries") == [1]


def test_retry_plan_ticker_must_be_a_string_in_valid_json(spark):
    configs = [
        '{"ticker":"A"}',
        '{"ticker":"A"},"x":1',
        '{"ticker":5}',
        '{"ticker":{"a":1}}',
    ]
    log = [
        {"run_date": day(n), "config_json": config} for n, config in enumerate(configs)
    ]
    plan = load_retry_plan(make_df(spark, schemas.LOAD_LOG, log))
    assert values(plan, "ticker", by="run_date") == ["A", None, None, None]


def test_close_with_duplicate_key_is_null_without_rejecting_document(spark):
    payload = '{"timestamp":"t","data":{"close":{"a":1,"a":2},"options":[{"option":"a","bid":1}]}}'
    flattened = chain_flatten(
        make_df(spark, schemas.DOCUMENTS, [document(1, payload=payload)])
    )
    assert collect_tuples(flattened, "bid underlying_close vendor_timestamp") == [
        (1, None, "t")
    ]
