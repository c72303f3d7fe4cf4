"""Streaming jobs exposed as queries. Each processes all available input in a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from strikemart.sources.scratch import scratch_folder
from strikemart.streaming import bars, documents, quotes
from strikemart.streaming.base import TableStream


def _run_stream(
    stream: type[TableStream], spark: SparkSession, folder: str
) -> DataFrame:
    return stream(spark, folder, scratch_folder(spark, "stream")).catch_up()


def chain_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all documents and return the stored chain with each quote's source document."""
    return _run_stream(documents.ChainStream, spark, folder)


def stream_landing_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed documents per hour."""
    return _run_stream(documents.LandingMonitor, spark, folder)


def stream_daily_gex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily gamma exposure and put/call ratio from streamed quotes."""
    return _run_stream(quotes.DailyGexStream, spark, folder)


def stream_gex_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all quotes and return the final set of gamma alerts."""
    return _run_stream(quotes.GexAlertStream, spark, folder)


def stream_flow_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all quotes and return the final set of flow alerts."""
    return _run_stream(quotes.FlowAlertStream, spark, folder)


def stream_position_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's milestones from streamed quotes."""
    return _run_stream(quotes.MilestoneStream, spark, folder)


def stream_bar_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build bars with true range and average true range (ATR) from streamed vendor pulls."""
    return _run_stream(bars.BarFactStream, spark, folder)


def stream_close_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile streamed external closing prices against streamed bars."""
    return _run_stream(bars.CloseReconciliationStream, spark, folder)
