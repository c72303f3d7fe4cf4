"""Tests for value at risk against hand-calculated results."""

import pytest

from strikemart import schemas
from strikemart.operators.risk import compute_value_at_risk
from tests.builders import day, make_df, position, collect_tuples

RISK_COLUMNS = (
    "pull_date scope ticker positions scenarios value_at_risk expected_shortfall"
)


def compute_risk(spark, spots_by_ticker, *positions, **options):
    rows = [
        {"ticker": ticker, "pull_date": day(offset), "spot": spot}
        for ticker, history in spots_by_ticker.items()
        for offset, spot in history.items()
    ]
    spots_df = make_df(spark, "pull_date date, ticker string, spot double", rows)
    return collect_tuples(
        compute_value_at_risk(
            spots_df, make_df(spark, schemas.POSITIONS, positions), **options
        ),
        RISK_COLUMNS,
    )


def test_sums_losses_by_date_and_caps_warrant_loss_at_its_value(spark):
    spots = {"ABC": {0: 20, 1: 10, 2: 0, 3: 12, 4: 24}, "XYZ": {0: 8, 1: 4, 4: 2}}
    spots["UNHELD"] = {0: 1, 4: 9}
    short_position = position("p2", ticker="XYZ", warrant_qty=0, share_qty=-10)
    results = compute_risk(
        spark, spots, position(), short_position, position("p3", warrant_strike=None)
    )
    # ABC is worth 160 at spot 24, 60 if spot halves and 520 if it doubles. XYZ gains 10 in both scenarios.
    assert results[-3:] == [
        (day(4), "book", None, 2, 2, 90, 90),
        (day(4), "ticker", "ABC", 1, 2, 100, 100),
        (day(4), "ticker", "XYZ", 1, 2, -10, -10),
    ]
    assert (day(2), "ticker", "ABC", 1, 1, 0, 0) in results and results[0][0] == day(1)


def test_rounds_tail_size_up_and_excludes_returns_outside_lookback(spark):
    prices = [1000, 100, 50, 40, *[40] * 19]
    share_position = position(warrant_qty=0, share_qty=1)
    *_, latest = compute_risk(
        spark, {"ABC": dict(enumerate(prices))}, share_position, days=20
    )
    assert latest[3:] == pytest.approx((1, 21, 8, 14))
