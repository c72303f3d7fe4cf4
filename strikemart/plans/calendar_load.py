"""Load the holiday and event lists and publish the trading calendar."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikemart.operators.calendar import build_date_spine, build_trading_calendar
from strikemart.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_unique,
)
from strikemart.plans.assertions import count_violations, summarise_assertions
from strikemart.plans.run import Run, start_run
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.tables import Table

log = logging.getLogger(__name__)


def load_calendar(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the holiday and event tables and return the calendar built from them."""
    with start_run(spark, "load_calendar", source, target) as run:
        return publish_calendar(run)


def publish_calendar(run: Run) -> DataFrame:
    """Run the `load_calendar` step. Invalid dates fail it before any stored list is modified."""

    def write_calendar_tables(calendar: Table) -> None:
        holidays = run.inputs.holidays
        events = run.inputs.events
        unknown_types = check_accepted_values(events, "event_type")
        _validate_calendar_lists(holidays, events, unknown_types)
        run_concurrently(
            run.spark,
            lambda: run.table(catalog.HOLIDAYS).publish(holidays),
            lambda: run.table(catalog.EVENTS).publish(events),
            lambda: run.table(catalog.UNKNOWN_EVENT_TYPES).publish(unknown_types),
            lambda: calendar.publish(
                build_trading_calendar(build_date_spine(run.spark), holidays, events)
            ),
        )

    return run.update(catalog.CALENDAR, write_calendar_tables).read()


def _validate_calendar_lists(
    holidays: DataFrame, events: DataFrame, unknown_types: DataFrame
) -> None:
    results = summarise_assertions(
        count_violations(
            "holidays without a date", check_not_null(holidays, ["holiday_date"])
        ),
        count_violations(
            "repeated holiday dates", check_unique(holidays, ["holiday_date"])
        ),
        count_violations(
            "events without a date", check_not_null(events, ["event_date"])
        ),
        count_violations("unknown event types", unknown_types),
    )
    failure_counts = dict(
        results.filter(col("failures") > 0).select("test_name", "failures").collect()
    )
    if unknown_count := failure_counts.pop("unknown event types", 0):
        log.warning(
            "%d unknown event types: see %s",
            unknown_count,
            catalog.UNKNOWN_EVENT_TYPES.name,
        )
    if failure_counts:
        raise ValueError(f"the calendar lists are faulty: {failure_counts}")
