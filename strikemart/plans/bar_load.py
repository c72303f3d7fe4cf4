"""Load vendor pulls into the bar table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators.bars import LOOKBACK_DAYS, build_daily_bars
from strikemart.plans.run import Run, start_run
from strikemart.sources import catalog
from strikemart.sources.tables import Table

log = logging.getLogger(__name__)


class BarLoadResult(NamedTuple):
    """The bar table after a load, with its inserted and total row counts."""

    bars: DataFrame
    inserted: int
    total: int


def load_bars(
    spark: SparkSession, source: str, target: str, lookback_days: int = LOOKBACK_DAYS
) -> BarLoadResult:
    """Insert bars for days that are not stored yet. Existing bars are never updated.

    The write is atomic: readers never see a partial batch, even if the load is killed.
    """
    with start_run(spark, "load_bars", source, target) as run:
        return update_bars(run, lookback_days)


def update_bars(run: Run, lookback_days: int = LOOKBACK_DAYS) -> BarLoadResult:
    """Run the `load_bars` step. Row counts come from the Parquet footers of the affected months."""

    def insert_new_bars(table: Table) -> int:
        count_before = table.row_count()
        table.insert_missing(build_daily_bars(run.inputs.vendor_bars, lookback_days))
        return table.row_count() - count_before

    table = run.update(catalog.BARS, insert_new_bars, lookback_days=lookback_days)
    result = BarLoadResult(table.read(), run.rows_loaded, table.row_count())
    log.info("inserted %d bars, %d in total", result.inserted, result.total)
    return result
