"""Retry chain loads that the mart's load log shows as failed or killed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    md5,
    struct,
    to_json,
    unix_seconds,
)

from strikemart.functions.labels import first_match
from strikemart.operators.documents import count_document_entries
from strikemart.operators.load_log import LOAD_KEY, load_retry_plan, with_ticker
from strikemart.plans.chain_load import merge_entries, receiving
from strikemart.plans.run import Run, Source, start_run, utc_now
from strikemart.schemas import TICKER_DAY
from strikemart.sources import catalog
from strikemart.sources.scratch import materialize
from strikemart.sources.tables import Table

# A load's source, date and ticker, using the column names of the document schema.
_PULL_KEY = ["provider", *TICKER_DAY]
_ATTEMPT_KEY = ["run_date", "job_id"]


def recover_loads(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Retry each incomplete load of a ticker's chain from its redelivered documents.

    The log is seeded from the `ingestion_jobs` input, if present. An attempt is logged as
    'RUNNING' before its quotes are merged, so if this job is killed the next run retries the same
    loads. Its final status is 'SUCCESS' if any document could be parsed, and 'FAILED' otherwise.
    Returns each logged attempt with its load's `attempts` count, `still_open` flag and the number
    of quotes that the chain now has for that day.
    """
    with start_run(spark, "recover_loads", source, target) as run:
        log_table = run.table(catalog.LOAD_LOG)
        if run.inputs.has("ingestion_jobs"):
            log_table.initialize(lambda: log_table.insert_missing(run.inputs.load_log))
        attempts = materialize(_build_retry_attempts(run, log_table.read()))
        log_table.append(attempts)

        redelivered_docs = run.inputs.documents.join(attempts, _PULL_KEY, "left_semi")
        with receiving(redelivered_docs, run.inputs, run.target) as (chain, entries):
            merge_entries(chain, entries)
            completed_attempts = materialize(
                _with_attempt_results(attempts, redelivered_docs, entries)
            )
    # Wait until the run ends, or a rewritten month would keep this job's own record as 'RUNNING'.
    log_table.replace(completed_attempts, attempts.select(*_ATTEMPT_KEY))
    return _build_recovery_report(log_table, chain, attempts)


def _build_retry_attempts(run: Run, log_df: DataFrame) -> DataFrame:
    is_chain_load = (col("target_table") == catalog.CHAIN.name) & col(
        "ticker"
    ).isNotNull()
    return (
        load_retry_plan(log_df)
        .filter(is_chain_load)
        .select(*LOAD_KEY)
        .withColumns(
            {
                "provider": col("source_name"),
                "pull_date": col("run_date"),
                "job_id": concat(
                    lit(f"{run.id}-retry-"), md5(to_json(struct(*LOAD_KEY)))
                ),
                "started_at": lit(utc_now()),
                "run_status": lit("RUNNING"),
                "config_json": to_json(struct("ticker")),
                "triggered_by": lit(run.triggered_by),
            }
        )
    )


def _with_attempt_results(
    attempts: DataFrame, documents: DataFrame, entries: DataFrame
) -> DataFrame:
    doc_counts = (
        count_document_entries(documents)
        .groupBy(*_PULL_KEY)
        .agg(count("entries").alias("readable"))
    )
    symbol_counts = entries.groupBy(*_PULL_KEY).agg(
        count_distinct("option_symbol").alias("symbols")
    )
    readable_count = col("readable")
    now = lit(utc_now())
    error_conditions = {
        "no document was sent": readable_count.isNull(),
        "no document is readable": readable_count == 0,
    }
    return (
        attempts.join(doc_counts, _PULL_KEY, "left")
        .join(symbol_counts, _PULL_KEY, "left")
        .withColumns(
            {
                "run_status": first_match({"SUCCESS": readable_count > 0}, "FAILED"),
                "rows_ingested": coalesce("symbols", lit(0)),
                "error_message": first_match(error_conditions),
                "completed_at": now,
                "run_duration_sec": unix_seconds(now) - unix_seconds("started_at"),
            }
        )
    )


def _build_recovery_report(
    log_table: Table, chain: Table, attempts: DataFrame
) -> DataFrame:
    records = log_table.read_around(attempts)
    attempt_counts = (
        with_ticker(records).groupBy(*LOAD_KEY).agg(count("*").alias("attempts"))
    )
    incomplete_loads = load_retry_plan(records).select(
        *LOAD_KEY, lit(True).alias("still_open")
    )
    grouped_quotes = chain.read_around(attempts).groupBy(
        col("pull_date").alias("run_date"), "ticker"
    )
    return (
        records.join(attempts.select(*_ATTEMPT_KEY, "ticker"), _ATTEMPT_KEY)
        .join(attempt_counts, LOAD_KEY)
        .join(incomplete_loads, LOAD_KEY, "left")
        .join(
            grouped_quotes.agg(count("*").alias("chain_rows")),
            ["run_date", "ticker"],
            "left",
        )
        .fillna({"still_open": False, "chain_rows": 0})
        .select(
            *"source_name run_date ticker run_status rows_ingested error_message".split(),
            *"attempts still_open chain_rows".split(),
        )
    )
