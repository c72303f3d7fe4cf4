"""Load and build jobs exposed as queries. Each runs against a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from strikemart import schemas
from strikemart.operators import chain, documents, merge
from strikemart.plans.bar_load import load_bars
from strikemart.plans.calendar_load import load_calendar
from strikemart.plans.chain_load import audit_documents, backfill_chain, load_chain
from strikemart.plans.documentation import publish_catalog
from strikemart.plans.marts import build_bar_mart, build_options_mart
from strikemart.plans.recovery import recover_loads
from strikemart.plans.refresh import open_snapshot, refresh_snapshot
from strikemart.plans.run import start_run
from strikemart.plans.spot_fallback import mend_spots
from strikemart.queries.common import build_position_layers, read_unfiltered_chain
from strikemart.schemas import CONTRACT_DAY
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import materialize, scratch_folder
from strikemart.sources.tables import Table


def options_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily build of the options mart and return the dashboard."""
    return build_options_mart(spark, folder, scratch_folder(spark, "mart"))


def options_mart_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard after a second daily run with later documents and updated positions."""
    mart_path = scratch_folder(spark, "mart")
    build_options_mart(spark, folder, mart_path)
    return build_options_mart(spark, _later_inputs(spark, folder), mart_path)


def load_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the log's incomplete chain loads using the later documents and return the outcomes."""
    return recover_loads(
        spark, _later_inputs(spark, folder), scratch_folder(spark, "mart")
    )


def _later_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        spark,
        folder,
        chain_documents="later_chain_documents",
        warrant_positions="later_warrant_positions",
    )


def bar_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily build of the bar mart and return the regime table."""
    return build_bar_mart(spark, folder, scratch_folder(spark, "mart"))


def mart_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build both marts and return the data type and profile of every published column."""
    options_path = scratch_folder(spark, "mart")
    bars_path = scratch_folder(spark, "mart")
    run_concurrently(
        spark,
        lambda: build_options_mart(spark, folder, options_path),
        lambda: build_bar_mart(spark, folder, bars_path),
    )
    return publish_catalog(spark, options_path, bars_path)


def spot_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing spots in stored quotes from bar closes and return each ticker-day's outcome."""
    options_path = scratch_folder(spark, "mart")
    bars_path = scratch_folder(spark, "mart")
    with start_run(spark, "first_snapshot", folder, options_path) as run:
        run_concurrently(
            spark,
            lambda: open_snapshot(run),
            lambda: load_bars(spark, folder, bars_path),
        )
    return mend_spots(spark, options_path, bars_path)


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the calendar built from the validated holiday and event lists."""
    return load_calendar(spark, folder, scratch_folder(spark, "mart"))


def chain_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load of the landed documents and return the stored chain."""
    return load_chain(spark, folder, scratch_folder(spark, "mart"))


def chain_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving documents and return the merge outcome for each quote."""
    return backfill_chain(spark, folder, scratch_folder(spark, "mart"))


def snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker-days restated by the landed documents, with old and new values."""
    return refresh_snapshot(spark, folder, scratch_folder(spark, "mart"))


def ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion outcome of every landed document, as recorded in the load log."""
    return audit_documents(spark, folder, scratch_folder(spark, "mart"))


def bar_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all vendor pulls and return the stored bars."""
    return load_bars(spark, folder, scratch_folder(spark, "mart")).bars


def chain_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed documents into one typed row per contract entry."""
    return documents.chain_flatten(Inputs(spark, folder).documents)


def _landed_chain(spark: SparkSession, folder: str) -> DataFrame:
    latest_entries = chain.get_latest_entries(chain_flatten(spark, folder))
    return chain.occ_decode(latest_entries).select(*schemas.CHAIN.names)


def incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the daily load, merging landed quotes into the chain and skipping late arrivals."""
    existing = read_unfiltered_chain(spark, folder)
    incoming = materialize(_landed_chain(spark, folder))
    return merge.incremental_merge(existing, incoming, CONTRACT_DAY, "pull_date")


def insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an insert-only load, returning landed quotes whose keys are not in the history."""
    existing_keys = Inputs(spark, folder).quotes.select(*CONTRACT_DAY).distinct()
    return merge.find_missing_rows(
        _landed_chain(spark, folder), existing_keys, CONTRACT_DAY
    )


def table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish strike-level gamma exposure to a date-partitioned table and read it back."""
    table = Table.open(spark, scratch_folder(spark, "mart"), catalog.STRIKE_GEX)
    table.publish(build_position_layers(spark, folder).strike_gex)
    return table.read()
