"""Data-quality scorecards that aggregate each mart's violations into eight control classes."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from strikemart.functions.labels import first_match
from strikemart.operators.quality import check_freshness, union_findings
from strikemart.operators.reconciliation import (
    CLOSE_METRIC,
    build_mart_metrics,
    reconcile,
)
from strikemart.plans.run import Run, start_run
from strikemart.sources import catalog
from strikemart.sources.files import Location
from strikemart.sources.inputs import Inputs
from strikemart.sources.tables import Table

MIN_BAR_HISTORY = 250

# Maps each control class to the tests that count towards it.
OPTIONS_CONTROLS = {
    "pk_integrity": ["keys_not_null", "fact_type_not_null"],
    "fk_integrity": ["iv_date_in_calendar"],
    "completeness_volume": ["pull_row_count"],
    "accepted_ranges": ["spot_range", "event_type_accepted"],
    "duplicate_detection": ["keys_unique", "fact_grain_unique"],
    "null_rate_threshold": ["greek_null_rate", "chain_spot_not_null"],
}
BAR_CONTROLS = {
    "pk_integrity": ["keys_not_null"],
    "fk_integrity": ["bar_date_in_calendar"],
    "accepted_ranges": ["close_range"],
    "duplicate_detection": ["keys_unique"],
    "null_rate_threshold": ["fact_prices_not_null"],
}


def _violations_from_tests(
    results: DataFrame, controls: Mapping[str, Sequence[str]]
) -> DataFrame:
    conditions = {
        name: col("test_name").isin(tests) for name, tests in controls.items()
    }
    return results.select(
        first_match(conditions).alias("control_class"),
        col("failures").alias("violations"),
        lit(0).alias("warnings"),
    ).dropna(subset="control_class")


def _violations_from_grades(control: str, results: DataFrame) -> DataFrame:
    status = col("status")
    return results.agg(
        lit(control).alias("control_class"),
        count_if(status.isin("warn", "error")).alias("violations"),
        count_if(status == "warn").alias("warnings"),
    )


def build_scorecard(
    options_tests: DataFrame,
    bar_tests: DataFrame,
    quotes: DataFrame,
    snapshot: DataFrame,
    bars: DataFrame,
    inputs: Inputs,
    as_of: datetime,
) -> DataFrame:
    """Build eight rows per mart, one per control class. A class with only warnings gets 'warn'."""
    metrics = build_mart_metrics(snapshot, bars)
    reconciled = reconcile(metrics, inputs.outside_metrics, inputs.reconciliation_rules)
    is_bar_metric = col("metric") == CLOSE_METRIC
    history_status = first_match({"error": count("*") < MIN_BAR_HISTORY}, "pass")
    findings = {
        "options": [
            _violations_from_tests(options_tests, OPTIONS_CONTROLS),
            _violations_from_grades("freshness", check_freshness(quotes, as_of)),
            _violations_from_grades(
                "business_reconciliation", reconciled.filter(~is_bar_metric)
            ),
        ],
        "bars": [
            _violations_from_tests(bar_tests, BAR_CONTROLS),
            _violations_from_grades("freshness", check_freshness(bars, as_of)),
            _violations_from_grades(
                "business_reconciliation", reconciled.filter(is_bar_metric)
            ),
            _violations_from_grades(
                "completeness_volume",
                bars.groupBy("ticker").agg(history_status.alias("status")),
            ),
        ],
    }
    by_mart = {
        mart: reduce(DataFrame.unionByName, dfs) for mart, dfs in findings.items()
    }
    violations = F.sum("violations")
    status = first_match(
        {"pass": violations == 0, "warn": violations == F.sum("warnings")}, "fail"
    )
    return (
        union_findings("mart", by_mart)
        .groupBy("mart", "control_class")
        .agg(violations.alias("violations"), status.alias("status"))
    )


def publish_scorecard(run: Run, scorecard: DataFrame, as_of: datetime) -> DataFrame:
    """Publish the 16-row scorecard table and export each mart to `scorecards/<mart>.json`."""
    published = run.publish(catalog.SCORECARD, scorecard)
    controls_by_mart: dict[str, list[dict]] = {}
    for mart, control, violations, status in sorted(published.collect()):
        entry = {"control_class": control, "violations": violations, "status": status}
        controls_by_mart.setdefault(mart, []).append(entry)
    for mart, controls in controls_by_mart.items():
        payload = {"mart": mart, "as_of": as_of.isoformat(), "controls": controls}
        file = Location(run.spark, run.target) / f"scorecards/{mart}.json"
        file.write_text(json.dumps(payload, indent=2))
    return published


def score_marts(
    spark: SparkSession, source: str, target: str, as_of: datetime
) -> DataFrame:
    """Publish scorecards for the two marts already built in `target`."""
    with start_run(spark, "scorecard", source, target) as run:
        specs = (
            catalog.OPTIONS_TESTS,
            catalog.BAR_TESTS,
            catalog.CHAIN,
            catalog.DAILY_SNAPSHOT,
            catalog.BARS,
        )
        tables = [Table(spark, target, spec).read() for spec in specs]
        return publish_scorecard(
            run, build_scorecard(*tables, run.inputs, as_of), as_of
        )
