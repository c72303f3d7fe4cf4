"""Load landed documents into the chain table.

The three load paths differ only in how they handle late-arriving documents: the daily load skips
them, the backfill loads only those, and `merge_entries` keeps the latest pull for any date.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from strikemart.operators import chain, documents, load_log, merge
from strikemart.operators.skew import can_broadcast
from strikemart.plans.run import Run, start_run, utc_now
from strikemart.schemas import CONTRACT_DAY, DELIVERY
from strikemart.session import run_concurrently
from strikemart.sources import catalog
from strikemart.sources.chain_table import ChainTable
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import cached, materialize
from strikemart.sources.tables import Table


def open_chain(inputs: Inputs, target: str) -> ChainTable:
    """Open the chain table, seeding a new one from `option_quotes` if that input exists."""
    table = ChainTable.open(inputs.spark, target, catalog.CHAIN)
    if inputs.has("option_quotes"):
        table.initialize(lambda: _store_history(table, inputs.quotes))
    return table


def _store_history(table: Table, quotes: DataFrame) -> None:
    """Write historical quotes to the chain table, shuffling each quote at most once.

    If the history is already clustered by date, only re-pulled quotes are shuffled.
    """
    if not table.is_empty():
        table.insert_missing(chain.build_daily_chain(quotes, CONTRACT_DAY))
    elif can_broadcast(quotes):
        table.in_place().append(chain.build_daily_chain(quotes, ["pull_date"]))
    elif table.is_grouped(quotes):
        table.in_place().append(chain.build_daily_chain_from_stored(quotes))
    else:
        table.in_place().append(
            chain.build_daily_chain(quotes.repartitionByRange(*CONTRACT_DAY))
        )


@contextmanager
def receiving(
    landed: DataFrame, inputs: Inputs, target: str
) -> Iterator[tuple[ChainTable, DataFrame]]:
    """Yield the chain table and the quotes from the `landed` documents, which are parsed once.

    Malformed documents are quarantined in the rejected documents table.
    """
    rejected_table = Table.open(inputs.spark, target, catalog.REJECTED_DOCUMENTS)
    with cached(documents.parse_entries(landed)) as entries:
        table, _ = run_concurrently(
            inputs.spark,
            lambda: open_chain(inputs, target),
            lambda: rejected_table.insert_missing(
                documents.get_malformed_documents(entries)
            ),
        )
        yield table, documents.quote_rows(entries)


def load_chain(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run the daily load: insert new days, upsert each ticker's latest day and skip older days.

    The write is atomic: readers never see a partial batch, even if the load is killed.
    Returns the full chain. Documents processed by an earlier load are not parsed again.
    """
    with start_run(spark, "load_chain", source, target) as run:
        return update_chain(run).read().drop("doc_id")


def update_chain(run: Run) -> ChainTable:
    """Run the `load_chain` step. Only newly written data is read back from the chain table."""

    def load_pending_documents(_: Table) -> int:
        loaded_table = run.table(catalog.LOADED_DOCUMENTS)
        landing_path = run.inputs.folder.path
        checkpoint = (loaded_table.read_note("landed") or {}).get(landing_path, {})
        landed, checkpoint = run.inputs.new_documents(checkpoint)
        pending_docs = find_pending_documents(landed, loaded_table)
        with receiving(pending_docs, run.inputs, run.target) as (table, batch):
            on_time = merge.filter_on_time_rows(
                batch, table.high_water_marks(), "pull_date"
            )
            latest_quotes = materialize(
                chain.occ_decode(chain.get_latest_entries(on_time))
            )
        table.in_place(
            not can_broadcast(latest_quotes) and table.is_grouped(latest_quotes)
        ).upsert(latest_quotes)
        row_count, *_ = run_concurrently(
            run.spark,
            latest_quotes.count,
            table.high_water_marks,
            lambda: loaded_table.append(pending_docs),
        )
        loaded_table.write_note("landed", {landing_path: checkpoint})
        return row_count

    run.update(catalog.CHAIN, load_pending_documents)
    return ChainTable(run.spark, run.target, catalog.CHAIN)


def find_pending_documents(landed: DataFrame, loaded_table: Table) -> DataFrame:
    """Return the documents not yet loaded, identified by delivery key without reading payloads.

    The payload scan skips other dates and files that landed before the earliest pending document.
    """
    if loaded_table.is_empty():
        return landed
    delivery_keys = landed.select(*DELIVERY)
    new_keys = materialize(
        merge.find_missing_rows(
            delivery_keys, loaded_table.read_around(delivery_keys), DELIVERY
        )
    )
    pull_dates, earliest_micros = new_keys.agg(
        collect_set("pull_date"), unix_micros(F.min("landed_at"))
    ).first()
    min_landed_at = timestamp_micros(lit(earliest_micros or 0))
    candidate_docs = landed.filter(
        col("pull_date").isin(pull_dates) & (col("landed_at") >= min_landed_at)
    )
    return candidate_docs.join(new_keys, DELIVERY, "semi")


def backfill_chain(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the late documents that the daily load skips and return each quote's outcome.

    A late quote is inserted, or replaces a stored one with the same or an earlier pull time.
    Outcomes are written to `backfill_outcomes` before the upsert, so a rerun still reports the
    old values.
    """
    with start_run(spark, "backfill_chain", source, target) as run:
        with run.step(catalog.CHAIN.name, backfill=True) as step:
            with receiving(run.inputs.documents, run.inputs, run.target) as (
                table,
                batch,
            ):
                late_quotes = merge.filter_late_rows(
                    batch, table.high_water_marks(), "pull_date"
                )
                deduped_quotes = materialize(chain.get_latest_entries(late_quotes))
            outcomes = materialize(
                chain.with_backfill_outcome(
                    deduped_quotes, table.read_around(deduped_quotes)
                )
            )
            report = chain.build_backfill_report(outcomes)
            report_table = run.table(catalog.BACKFILL_OUTCOMES)
            report_table.insert_missing(report)
            accepted = chain.occ_decode(outcomes.filter(col("outcome") != "kept"))
            table.upsert(accepted)
            run.rows_loaded = step.rows_ingested = accepted.count()
        return report_table.read_matching(report.select(*report_table.spec.key))


def merge_entries(table: Table, entries: DataFrame) -> None:
    """Upsert quotes for any date into the chain. The result does not depend on call order.

    Only new or newer quotes are written. On a pull time tie, a stored quote without a `doc_id`
    is replaced.
    """
    table.upsert_newer(
        chain.occ_decode(chain.get_latest_entries(entries)), ["pull_ts_utc", "doc_id"]
    )


def audit_documents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append a record for every landed document to the load log, and return their outcomes."""
    with start_run(spark, "audit_documents", source, target) as run:
        started_at = utc_now()
        audit = materialize(
            load_log.ingestion_audit(run.inputs.documents, run.inputs.quotes)
        )
        completed_at = utc_now()
        metadata_columns = {
            "job_id": concat(lit(f"{run.id}-doc-"), col("doc_id").cast("string")),
            "started_at": lit(started_at),
            "completed_at": lit(completed_at),
            "run_duration_sec": lit(round((completed_at - started_at).total_seconds())),
            "config_json": to_json(struct("ticker", "doc_id")),
            "triggered_by": lit(run.triggered_by),
        }
        run.table(catalog.LOAD_LOG).append(audit.withColumns(metadata_columns))
        return audit
