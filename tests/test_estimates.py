"""Tests for numerical solvers and sketch-based estimates against brute-force Python results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    exp,
    explode,
    floor,
    lit,
    log2,
    randn,
    sequence,
    when,
)

from strikemart.operators.market import (
    QUANTILES,
    estimate_distinct_contracts,
    estimate_iv_quantiles,
)
from strikemart.operators.pricing import build_solved_iv_report, iv_smile_fit
from strikemart.operators.zero_gamma import compute_zero_gamma_level
from tests.builders import MONDAY, day, fact, make_facts_df


def black_scholes_d1(row, spot, vol):
    years = row["dte"] / 365
    return (math.log(spot / row["strike"]) + (0.04 + vol**2 / 2) * years) / (
        vol * math.sqrt(years)
    )


def model_price(row, vol):
    years = row["dte"] / 365
    d1 = black_scholes_d1(row, row["spot"], vol)
    n1, n2 = (
        math.erfc(-d / math.sqrt(2)) / 2 for d in (d1, d1 - vol * math.sqrt(years))
    )
    discounted_strike = row["strike"] * math.exp(-0.04 * years)
    call_price = row["spot"] * n1 - discounted_strike * n2
    return (
        call_price
        if row["option_type"] == "call"
        else call_price - row["spot"] + discounted_strike
    )


def net_exposure(rows, spot):
    total = 0.0
    for row in rows:
        if (vol := row["implied_vol"]) and row["strike"] > 0:
            density = math.exp(
                -(black_scholes_d1(row, spot, vol) ** 2) / 2
            ) / math.sqrt(2 * math.pi)
            gamma = density / (spot * vol * math.sqrt(row["dte"] / 365))
            sign = 1 if row["option_type"] == "call" else -1
            total += sign * gamma * row["open_interest"] * spot * spot
    return total


def test_solved_volatilities_reproduce_their_prices(spark):
    rng, rows = random.Random(1), {}
    for index in range(3000):
        spot = rng.choice([0.5, 20, 4000])
        vol = math.exp(rng.uniform(-5, 2))
        terms = (
            spot * rng.lognormvariate(0, 0.6),
            rng.choice("CP"),
            day(rng.randrange(8, 2000)),
        )
        row = fact(*terms, spot=spot, implied_vol=vol, option_symbol=str(index))
        rows[str(index)] = {**row, "mid_price": max(model_price(row, vol), 1e-9)}

    statuses = set()
    for result in build_solved_iv_report(
        make_facts_df(spark, *rows.values())
    ).collect():
        row = rows.pop(result.option_symbol)
        statuses.add(result.status)
        if (
            model_price(row, 0.01) + 0.005
            <= row["mid_price"]
            <= model_price(row, 5) - 0.005
        ):
            assert result.status == "solved"
            assert result.solved_iv == pytest.approx(row["implied_vol"], abs=1e-8)
        else:
            assert (result.status, result.solved_iv) == ("out_of_range", None)
    assert not rows and statuses == {"solved", "out_of_range"}


def test_facts_with_invalid_inputs_are_not_solved(spark):
    invalid_inputs = [
        {"spot": 0.0},
        {"spot": -1.0},
        {"strike": 0},
        {"side": "X"},
        {"mid_price": None},
    ]
    rows = [
        fact(**{"mid_price": 1.0, **overrides})
        for overrides in [*invalid_inputs, {"mid_price": 0.0}]
    ]
    results = build_solved_iv_report(make_facts_df(spark, *rows)).collect()
    assert [(row.status, row.solved_iv) for row in results] == [("no_input", None)] * 6


def test_smile_fit_matches_least_squares_even_when_ill_conditioned(spark):
    rng = random.Random(2)
    chains = [
        (20, [15, 18, 20, 20, 22, 30]),
        (20, [19, 20, 21]),
        (1, [100, 100.01, 100.02, 100.03]),
        (100, [100, 100.001, 150]),
        (2000, [20 + n / 100 for n in range(500)]),
    ]
    points = [[(k, rng.uniform(0.2, 0.6)) for k in strikes] for _, strikes in chains]
    rows = [
        fact(k, on=n, spot=chains[n][0], implied_vol=iv)
        for n, chain in enumerate(points)
        for k, iv in [*chain, (0, 0.3), (7, 0.0), (8, None)]
    ]
    rows += [fact(k, on=10, implied_vol=0.3) for k in (10, 10, 20, 20)]
    rows += [fact(k, on=11, implied_vol=0.3, spot=0.0) for k in (10, 20, 30)]
    rows += [fact(on=12, implied_vol=0.3)]

    fits = iv_smile_fit(make_facts_df(spark, *rows)).orderBy("pull_date").collect()
    for fit, (spot, _), chain in zip(fits, chains, points, strict=True):
        strikes, vols = np.array(chain).T
        x = np.log(strikes / spot)
        fitted_vols = fit.atm_level + fit.slope * x + fit.curvature * x * x
        reference_vols = np.polynomial.Polynomial.fit(x, vols, 2)(x)
        assert fit.points == len(chain)
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean((fitted_vols - vols) ** 2)), abs=1e-7
        )
        assert fit.rmse <= np.sqrt(np.mean((reference_vols - vols) ** 2)) + 1e-5


def test_zero_gamma_price_is_a_root_in_bracket_nearest_to_spot(spark):
    rng = random.Random(3)
    facts_by_day = defaultdict(list)
    for n in range(60):
        spot = {0: 0.0, 1: -20.0}.get(n, 20.0)
        for _ in range(12):
            vol = None if n == 2 else rng.choice([None, 0.0, 0.05, 0.1, 0.3])
            terms = (
                rng.choice([0, *range(15, 26)]),
                rng.choice("CCPX"),
                day(n + 20),
                n,
            )
            row = fact(
                *terms, spot=spot, implied_vol=vol, open_interest=rng.randrange(1, 900)
            )
            facts_by_day[day(n)].append(row)

    levels = compute_zero_gamma_level(
        make_facts_df(spark, *sum(facts_by_day.values(), []))
    ).collect()
    assert len(levels) == 60 and max(level.crossings for level in levels) > 2
    for level in levels:
        rows, grid = facts_by_day[level.pull_date], [
            level.spot * (0.8 + 0.02 * i) for i in range(21)
        ]
        gex = [net_exposure(rows, price) if price > 0 else 0 for price in grid]
        brackets = [
            i
            for i in range(20)
            if min(gex[i : i + 2]) < -1e-6 and max(gex[i : i + 2]) > 1e-6
        ]
        assert level.crossings == len(brackets)
        assert (level.zero_gamma_price is None) == (not brackets)
        if brackets:
            nearest, price = (
                min(brackets, key=lambda i: abs(i - 9.5)),
                level.zero_gamma_price,
            )
            assert grid[nearest] < price < grid[nearest + 1]
            assert (
                net_exposure(rows, price * 0.9999) * net_exposure(rows, price * 1.0001)
                <= 0
            )


def test_quantiles_are_within_rank_error_bounds(spark):
    log_scaled_day_offset = floor(log2(col("id") + 1) * 2).cast("int")
    facts = spark.range(90_000).select(
        date_add(lit(MONDAY), log_scaled_day_offset).alias("pull_date"),
        when(col("id") % 50 != 7, F.round(exp(randn(1)) - 0.2, 3)).alias("implied_vol"),
    )
    vols_by_period = defaultdict(list)
    for pull_date, vol in facts.filter("implied_vol > 0").collect():
        vols_by_period["day", pull_date].append(vol)
        vols_by_period["month", pull_date.replace(day=1)].append(vol)

    for row in estimate_iv_quantiles(facts).collect():
        vols = np.array(vols_by_period.pop((row.grain, row.period_start)))
        assert row.n == len(vols)
        for name, q in QUANTILES.items():
            assert (vols < row[name]).sum() <= (q + 0.002) * row.n + 1
            assert (vols <= row[name]).sum() >= (q - 0.002) * row.n - 1
    assert not vols_by_period


def test_distinct_contract_estimates_ignore_duplicates_and_count_tickers_separately(
    spark,
):
    contract_counts = {"BIG": 50_000, "MID": 300, "ONE": 1}
    quotes = (
        spark.createDataFrame(list(contract_counts.items()), "ticker string, size int")
        .withColumn("n", explode(sequence(lit(1), "size")))
        .withColumn("volume", explode(array(lit(None), lit(0), 1 - col("n") % 2)))
        .withColumn("option_symbol", when(col("n") > 1, F.hex("n")).otherwise(""))
        .withColumn("pull_date", lit(MONDAY))
    )
    rows = {row.ticker: row for row in estimate_distinct_contracts(quotes).collect()}
    assert (rows["ONE"].listed, rows["ONE"].traded, rows[None].scope) == (
        1,
        0,
        "market",
    )
    for ticker, count in {
        **contract_counts,
        None: sum(contract_counts.values()),
    }.items():
        assert rows[ticker].quote_rows == 3 * count
        assert (rows[ticker].listed, rows[ticker].traded) == pytest.approx(
            (count, count // 2), 0.03
        )
