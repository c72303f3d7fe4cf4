"""Backfill spot prices for days when the chain feed provided no usable value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from strikemart import schemas
from strikemart.functions.labels import first_match
from strikemart.operators.merge import symmetric_difference
from strikemart.operators.spots import find_spot_gaps, with_bar_close
from strikemart.plans.restatement import TickerDays, RestatedLayers
from strikemart.plans.run import Run, start_run
from strikemart.schemas import TICKER_DAY
from strikemart.sources import catalog
from strikemart.sources.chain_table import REFRESH, ChainTable
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import materialize
from strikemart.sources.tables import Table


def mend_spots(spark: SparkSession, options_mart: str, bar_mart: str) -> DataFrame:
    """Fall back to the stored bar close for quotes with no spot price, and restate those days.

    The vendor's chain data is not modified. Repaired ticker-days are written to `spot_fallbacks`
    with the bar's provider and applied by every later fact build. Facts and snapshots are restated
    immediately; downstream layers are restated by the next daily run. Rerunning changes no facts.

    Returns a report, also stored as `spot_repairs`, with one row per affected ticker-day: its
    status ('mended' or 'unavailable'), fact counts before and after, and snapshot metrics.
    """
    inputs = Inputs(
        spark, options_mart, warrant_positions=catalog.VALUED_POSITIONS.name
    )
    with start_run(spark, "mend_spots", inputs, options_mart) as run:
        chain = ChainTable(spark, options_mart, catalog.CHAIN)
        if REFRESH not in chain.readers():
            raise FileNotFoundError(
                f"no facts in {options_mart}; build the options mart first"
            )
        bars = Table(spark, bar_mart, catalog.BARS).read()
        gaps = materialize(with_bar_close(find_spot_gaps(chain.read()), bars))
        gap_days = TickerDays(gaps)
        baseline = materialize(_with_fact_count(gaps, run, gap_days, "old_facts"))

        _store_fallbacks(run, chain, gaps.dropna(subset="fallback_spot"))
        RestatedLayers(run, chain, chain.stale_days(REFRESH)).build("snapshot")
        chain.mark_current(REFRESH)

        status = first_match({"unavailable": col("fallback_spot").isNull()}, "mended")
        report = _with_fact_count(baseline, run, gap_days, "new_facts").withColumn(
            "status", status
        )
        snapshots = gap_days.read(run.table(catalog.DAILY_SNAPSHOT))
        return run.publish(
            catalog.SPOT_REPAIRS, report.join(snapshots, TICKER_DAY, "left")
        )


def _store_fallbacks(run: Run, chain: ChainTable, filled_gaps: DataFrame) -> None:
    """Save the fallbacks, first marking changed days as stale in case the run is interrupted."""
    fallbacks = filled_gaps.select(*schemas.SPOT_FALLBACKS.names)
    changed = materialize(
        symmetric_difference(run.table(catalog.SPOT_FALLBACKS).read(), fallbacks)
    )
    if not changed.isEmpty():
        chain.mark_stale(changed)
        run.publish(catalog.SPOT_FALLBACKS, fallbacks)


def _with_fact_count(
    report: DataFrame, run: Run, days: TickerDays, count_col: str
) -> DataFrame:
    facts = days.read(run.table(catalog.CONTRACT_FACTS))
    counts = facts.groupBy(*TICKER_DAY).agg(count("*").alias(count_col))
    return report.join(counts, TICKER_DAY, "left").fillna({count_col: 0})
