"""Audit stored marts to detect data corruption introduced after the build."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikemart.operators.dealing import make_ticker_partitioner
from strikemart.operators.quality import (
    has_any_null,
    check_freshness,
    check_unique,
    union_findings,
)
from strikemart.operators.skew import can_broadcast, get_local_group_keys
from strikemart.plans.assertions import (
    assert_bar_mart,
    assert_options_mart,
    count_violations,
    count_violations_where,
    summarise_assertions,
)
from strikemart.plans.layers import BarLayers, OptionLayers
from strikemart.plans.run import Run, start_run
from strikemart.schemas import TICKER_DAY
from strikemart.sources import catalog
from strikemart.sources.scratch import materialize
from strikemart.sources.tables import Table, TableSpec

AUDITED_TABLES = (
    catalog.CONTRACT_FACTS,
    catalog.STRIKE_GEX,
    catalog.DAILY_SNAPSHOT,
    catalog.POSITION_MONITOR,
    catalog.DASHBOARD,
)
_REQUIRED_COLUMNS = [*TICKER_DAY, "spot", "strike", "max_pain_strike"]


def audit_mart(
    spark: SparkSession, target: str, as_of: datetime, source: str | None = None
) -> DataFrame:
    """Validate the stored options mart without rebuilding it; publish and return the results.

    Each table in `AUDITED_TABLES` must pass 'not_null' on dates, tickers, spots and strikes,
    'unique' on its key, and 'complete': it covers every ticker-day in the facts (held tickers only
    for the position monitor). The chain must be 'fresh', with no ticker last pulled more than
    48 hours before `as_of`. If the `source` directory with the instrument and calendar lists is
    given, the build tests are also rerun on each stored mart.
    """
    with start_run(spark, "audit", source or target, target) as run:
        fact_days = (
            _read_table(run, catalog.CONTRACT_FACTS)
            .select(*TICKER_DAY)
            .dropna(subset="pull_date")
        )
        expected_days = materialize(fact_days.distinct())
        position_days = expected_days.join(
            _read_table(run, catalog.VALUED_POSITIONS), "ticker", "left_semi"
        )
        expected_overrides = {
            catalog.POSITION_MONITOR.name: position_days.select(*TICKER_DAY)
        }
        results = {
            spec.name: _audit_table(
                _read_table(run, spec),
                spec,
                expected_overrides.get(spec.name, expected_days),
            )
            for spec in AUDITED_TABLES
        }
        freshness = check_freshness(_read_table(run, catalog.CHAIN), as_of)
        results["chain"] = summarise_assertions(
            count_violations("fresh", freshness.filter(col("status") == "error"))
        )
        if source:
            _rerun_build_tests(run)
        return run.publish(catalog.AUDIT_RESULTS, union_findings("table_name", results))


def _read_table(run: Run, spec: TableSpec) -> DataFrame:
    return Table(run.spark, run.target, spec).read()


def _audit_table(df: DataFrame, spec: TableSpec, expected_days: DataFrame) -> DataFrame:
    return summarise_assertions(
        count_violations_where(
            df,
            not_null=has_any_null(
                [name for name in _REQUIRED_COLUMNS if name in df.columns]
            ),
        ),
        count_violations("unique", _find_duplicate_keys(df, spec)),
        count_violations(
            "complete", expected_days.subtract(df.select(*TICKER_DAY).distinct())
        ),
    )


def _find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate keys, first repartitioning large tables that are keyed by ticker.

    Keys compress so well that partitions sized by bytes would each hold millions of them.
    """
    if "ticker" in spec.key and not can_broadcast(df):
        df = make_ticker_partitioner(df)(df, spec.key)
    return check_unique(df, get_local_group_keys(df, spec.key))


def _rerun_build_tests(run: Run) -> None:
    def read_stored_layer(spec: TableSpec, derived_df: DataFrame) -> DataFrame:
        # The stored findings date from the build, so recompute them from the contracts.
        return (
            materialize(derived_df)
            if spec is catalog.PULL_FINDINGS
            else _read_table(run, spec)
        )

    calendar = _read_table(run, catalog.CALENDAR)
    chain, bars = (
        Table(run.spark, run.target, spec) for spec in (catalog.CHAIN, catalog.BARS)
    )
    if not chain.is_empty():
        layers = OptionLayers(
            chain.read(), _read_table(run, catalog.VALUED_POSITIONS), read_stored_layer
        )
        run.publish(
            catalog.OPTIONS_TESTS, assert_options_mart(layers, calendar, run.inputs)
        )
    if not bars.is_empty():
        results = assert_bar_mart(
            BarLayers(bars.read(), read_stored_layer), calendar, run.inputs
        )
        run.publish(catalog.BAR_TESTS, results)
