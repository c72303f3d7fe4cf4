"""Incrementally refresh the fact and snapshot tables for days on which the chain has changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from strikemart.plans.chain_load import merge_entries, open_chain, receiving
from strikemart.plans.restatement import (
    TickerDays,
    RestatedLayers,
    create_full_refresh_layers,
    record_position_changes,
)
from strikemart.plans.run import Run, start_run
from strikemart.schemas import TICKER_DAY
from strikemart.sources import catalog
from strikemart.sources.chain_table import REFRESH, ChainTable
from strikemart.sources.scratch import materialize

METRIC_COLUMNS = ["spot", "net_gex", "max_pain_strike", "pc_ratio"]


def refresh_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge new and late documents, then update the facts and snapshot to match a full rebuild.

    The first run publishes both tables in full. Later runs restate the ticker-days since changed
    by any load, backfill, stream or position edit. Those containing a quote from a document are
    reported with their before and after metrics, and recorded in `restated_days`.
    """
    with start_run(spark, "refresh_snapshot", source, target) as run:
        chain = open_snapshot(run)
        with run.step(catalog.CHAIN.name):
            with receiving(run.inputs.documents, run.inputs, run.target) as (
                _,
                entries,
            ):
                merge_entries(chain, entries)
        report = _restate_with_report(
            run, RestatedLayers(run, chain, chain.stale_days(REFRESH))
        )
        chain.mark_current(REFRESH)
        return report


def open_snapshot(run: Run) -> ChainTable:
    """Open the chain, ensuring the facts and snapshot are up to date except for its stale days."""
    chain = open_chain(run.inputs, run.target)
    record_position_changes(run, chain)
    if REFRESH not in chain.readers():
        create_full_refresh_layers(run, chain).build("snapshot")
        chain.mark_current(REFRESH)
    return chain


def _restate_with_report(run: Run, layers: RestatedLayers) -> DataFrame:
    """Restate the changed days and return their before and after metrics.

    The old metrics are written first, under a refresh ID that is reused after an interrupted run.
    """
    report_table = run.table(catalog.RESTATED_DAYS)
    refresh_id = report_table.read_note("unfinished") or run.id
    report_table.write_note("unfinished", refresh_id)
    document_days = layers.chain.dropna(subset="doc_id").select(*TICKER_DAY).distinct()
    report_keys = materialize(document_days.withColumn("refresh_id", lit(refresh_id)))

    report_table.insert_missing(
        _with_stored_metrics(report_keys, run, layers.changed, "old")
    )
    layers.build("snapshot")
    completed_report = _with_stored_metrics(
        report_table.read_matching(report_keys), run, layers.changed, "new"
    )
    report_table.replace(completed_report, report_keys)
    report_table.write_note("unfinished", None)
    return report_table.read_matching(report_keys).drop("refresh_id")


def _with_stored_metrics(
    report: DataFrame, run: Run, days: TickerDays, prefix: str
) -> DataFrame:
    """Add the currently stored metrics as `<prefix>_facts`, `<prefix>_spot` and so on."""
    fact_counts = (
        days.read(run.table(catalog.CONTRACT_FACTS)).groupBy(*TICKER_DAY).count()
    )
    snapshot = days.read(run.table(catalog.DAILY_SNAPSHOT))
    metrics = {
        "facts": coalesce("count", lit(0)),
        **{name: col(name) for name in METRIC_COLUMNS},
    }
    joined = report.join(fact_counts, TICKER_DAY, "left").join(
        snapshot, TICKER_DAY, "left"
    )
    return joined.withColumns(
        {f"{prefix}_{name}": metric for name, metric in metrics.items()}
    )
