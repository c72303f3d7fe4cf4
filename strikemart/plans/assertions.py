"""Data quality assertions that validate each mart after a build.

All violations are counted in a single Spark aggregation, so every assertion is evaluated and
reported even when others fail or the tables are empty.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from strikemart.functions.labels import first_match
from strikemart.operators import quality
from strikemart.operators.bars import PRICE_COLUMNS
from strikemart.operators.findings import (
    CONTRACT_TESTS,
    QUOTES,
    SPOT,
    explode_failed_tests,
)
from strikemart.operators.quality import (
    has_any_null,
    check_relationship,
    check_unique,
    has_unknown_label,
)
from strikemart.plans.layers import BarLayers, OptionLayers
from strikemart.schemas import BAR_DAY, TICKER_DAY
from strikemart.sources.inputs import Inputs


class Assertion(NamedTuple):
    """A list of test names and their violations, as rows of `test_name` and `failures`."""

    tests: list[str]
    violations: DataFrame


def count_violations(
    test_name: str, violations: DataFrame, weight: str | None = None
) -> Assertion:
    """Count one failure per row of `violations`, or the value of its `weight` column if given."""
    failures = col(weight) if weight else lit(1)
    failure_counts = violations.select(
        lit(test_name).alias("test_name"), failures.alias("failures")
    )
    return Assertion([test_name], failure_counts)


def count_violations_where(rows: DataFrame, **conditions: Column) -> Assertion:
    """Evaluate row-level failure conditions, keyed by test name, in a single scan of `rows`."""
    failed_tests = explode_failed_tests(rows, conditions, "test_name")
    return Assertion(
        list(conditions), failed_tests.select("test_name", lit(1).alias("failures"))
    )


def summarise_assertions(*assertions: Assertion) -> DataFrame:
    """Return one row per test name, with its total failures across assertions and its status."""
    test_names = sorted({name for assertion in assertions for name in assertion.tests})
    one_row = assertions[0].violations.sparkSession.range(1, numPartitions=1)
    zero_counts = one_row.select(
        explode(lit(test_names)).alias("test_name"), lit(0).alias("failures")
    )
    unioned = reduce(
        DataFrame.union, [assertion.violations for assertion in assertions], zero_counts
    )
    results = unioned.groupBy("test_name").agg(F.sum("failures").alias("failures"))
    return results.withColumn(
        "status", first_match({"pass": col("failures") == 0}, "fail")
    )


def assert_options_mart(
    layers: OptionLayers, calendar: DataFrame, inputs: Inputs
) -> DataFrame:
    """Evaluate the options mart's thirteen tests: nine on the data and four on the build itself."""
    iv = layers.iv_percentile
    instruments = inputs.instruments
    findings = layers.findings
    finding = col("finding")
    spots = findings.filter(finding == SPOT).withColumnRenamed("pull_date", "row_date")
    invalid_spots = quality.check_price_range_from_counts(
        spots, instruments, quality.SPOT_LIMITS
    )
    invalid_row_counts = quality.check_row_count_from_counts(
        findings.filter(finding == QUOTES), instruments
    )
    orphan_dates = check_relationship(iv, "pull_date", calendar, "date_key")
    invalid_events = quality.check_accepted_values(inputs.events, "event_type")
    violations = findings.filter(finding.isin(CONTRACT_TESTS)).select(
        "finding", "row_count"
    )
    missing_required = has_any_null([*TICKER_DAY, "spot", "max_pain_strike"])
    return summarise_assertions(
        Assertion(CONTRACT_TESTS, violations),
        count_violations_where(
            iv,
            keys_not_null=has_any_null([*TICKER_DAY, "expiry_bucket"]),
            labels_accepted=has_unknown_label("expiry_bucket", "iv_regime"),
            iv_percentile_range=~col("iv_percentile_252d").between(0, 100),
        ),
        count_violations_where(layers.snapshot, keys_not_null=missing_required),
        count_violations_where(calendar, keys_not_null=has_any_null(["date_key"])),
        count_violations_where(
            layers.trend, labels_accepted=has_unknown_label("gex_regime")
        ),
        count_violations_where(
            layers.alerts, labels_accepted=has_unknown_label("alert_type")
        ),
        count_violations_where(
            layers.flow_summary, labels_accepted=has_unknown_label("flow_signal")
        ),
        count_violations_where(
            layers.monitor,
            keys_not_null=has_any_null([*TICKER_DAY, "spot"]),
            labels_accepted=has_unknown_label("moneyness", "theta_regime"),
        ),
        count_violations("keys_unique", check_unique(calendar, ["date_key"])),
        count_violations(
            "keys_unique", check_unique(inputs.holidays, ["holiday_date"])
        ),
        count_violations("pull_row_count", invalid_row_counts),
        count_violations("gex_reasonable", quality.check_zscore(layers.snapshot)),
        count_violations("iv_date_in_calendar", orphan_dates),
        count_violations("spot_range", invalid_spots, weight="row_count"),
        count_violations("event_type_accepted", invalid_events, weight="row_count"),
    )


def assert_bar_mart(
    layers: BarLayers, calendar: DataFrame, inputs: Inputs
) -> DataFrame:
    """Evaluate the bar mart's fourteen tests: eleven on the data and three on the build itself."""
    tables = {"bar": layers.bars, "fact": layers.facts, "regime": layers.regime}
    orphans = {
        f"{name}_date_in_calendar": check_relationship(
            df, "trade_date", calendar, "date_key"
        )
        for name, df in tables.items()
    }
    invalid_closes = quality.check_price_range(
        layers.bars, "trade_date", "close", inputs.instruments, quality.BAR_CLOSE_LIMITS
    )
    missing_key = has_any_null(BAR_DAY)
    missing_close = has_any_null(["close"])
    return summarise_assertions(
        count_violations_where(
            layers.bars, keys_not_null=missing_key, bar_close_not_null=missing_close
        ),
        count_violations_where(
            layers.facts,
            keys_not_null=missing_key,
            fact_prices_not_null=has_any_null(PRICE_COLUMNS),
            **{
                f"fact_{price}_not_null": has_any_null([price])
                for price in PRICE_COLUMNS
            },
        ),
        count_violations_where(
            layers.regime,
            keys_not_null=missing_key,
            regime_close_not_null=missing_close,
            regime_accepted=has_any_null(["regime"]) | has_unknown_label("regime"),
        ),
        *[count_violations(name, df) for name, df in orphans.items()],
        *[
            count_violations("keys_unique", check_unique(df, BAR_DAY))
            for df in tables.values()
        ],
        count_violations("close_range", invalid_closes),
    )
