"""Tests that streams converge to the batch result despite late data, replays and restarts."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from strikemart.cli import main
from strikemart.queries.definitions import build_definition_sql
from strikemart.sources.tables import Table
from strikemart.streaming import bars, documents, quotes
from tests.builders import (
    data_files,
    day,
    document,
    entry,
    quote,
    corrupt_files,
    collect_tuples,
    values,
    vendor_bar,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

STREAMS = {
    "chain_stream_ingest": (documents.ChainStream, ["chain_documents"]),
    "stream_landing_monitor": (documents.LandingMonitor, ["chain_documents"]),
    "stream_daily_gex": (quotes.DailyGexStream, ["option_quotes"]),
    "stream_gex_alerts": (quotes.GexAlertStream, ["option_quotes"]),
    "stream_flow_alerts": (quotes.FlowAlertStream, ["option_quotes"]),
    "stream_position_milestones": (quotes.MilestoneStream, ["option_quotes"]),
    "stream_bar_facts": (bars.BarFactStream, ["vendor_bars"]),
    "stream_close_reconcile": (
        bars.CloseReconciliationStream,
        ["vendor_bars", "outside_metrics"],
    ),
}


def split_into_batches(rows):
    """Split rows into two random batches and a late batch of one early day plus a few other rows."""
    rng, batches = random.Random(3), [[], [], []]
    for row in rows:
        pull_ts = row.get("pull_ts_utc")
        is_late = (pull_ts and pull_ts.date() == day(8)) or rng.random() < 0.002
        batches[2 if is_late else rng.randrange(2)].append(row)
    return batches


def remove_last_commit(target, stream_cls):
    """Simulate a crash after the last batch's writes but before its checkpoint commit."""
    commits_dir = target / "_checkpoints" / stream_cls.name / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stream_in_pieces(spark, tables, folder, name):
    stream_cls, streaming_tables = STREAMS[name]
    source, target = folder / "in", folder / "out"
    write_inputs(
        source,
        **{
            table: rows
            for table, rows in tables.items()
            if table not in streaming_tables
        },
    )
    for batch_index in range(3):
        write_inputs(
            source,
            **{
                table: split_into_batches(tables[table])[batch_index]
                for table in streaming_tables
            },
        )
        result = stream_cls(spark, source, target).catch_up().toArrow()
    remove_last_commit(target, stream_cls)
    return result, stream_cls(spark, source, target).catch_up().toArrow()


@pytest.fixture(scope="module")
def streamed(spark, awkward_tables, tmp_path_factory):
    """Run all streams concurrently, since each is too small to keep the cores busy on its own."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                stream_in_pieces,
                spark,
                awkward_tables,
                tmp_path_factory.mktemp(name),
                name,
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_late_data_restarts_and_replay(
    streamed, awkward, name
):
    for result in streamed[name].result():
        assert_same_rows(result, run_sql(build_definition_sql(name), awkward))


def ingest_batch(spark, folder, stream_cls, *rows):
    source = write_inputs(folder / "in", option_quotes=list(rows))
    return stream_cls(spark, source, folder / "out").catch_up()


def test_repull_that_invalidates_only_fact_retracts_daily_row(spark, tmp_path):
    assert ingest_batch(spark, tmp_path, quotes.DailyGexStream, quote()).count() == 1
    assert ingest_batch(
        spark, tmp_path, quotes.DailyGexStream, quote(hour=22, open_interest=0)
    ).isEmpty()


def test_retracting_first_fact_retracts_alert_for_next_fact(spark, tmp_path):
    history = [quote(on=-40), quote(on=0, open_interest=900)]
    assert values(
        ingest_batch(spark, tmp_path, quotes.FlowAlertStream, *history), "oi_delta_1d"
    ) == [800]
    repull = quote(on=-40, hour=22, underlying_close=None)
    assert ingest_batch(spark, tmp_path, quotes.FlowAlertStream, repull).isEmpty()


def test_late_data_can_change_alert_dated_ten_days_later(spark, tmp_path):
    history = [quote(on=5, open_interest=200), quote(on=10, open_interest=300)]
    alerts_df = ingest_batch(spark, tmp_path, quotes.GexAlertStream, *history)
    assert collect_tuples(alerts_df, "pull_date alert_type") == [
        (day(10), "REGIME_CHANGE")
    ]
    alerts_df = ingest_batch(spark, tmp_path, quotes.GexAlertStream, quote(on=0))
    assert collect_tuples(alerts_df, "pull_date alert_type") == [
        (day(5), "REGIME_CHANGE")
    ]


def test_single_day_batch_keeps_latest_quotes_and_reads_only_affected_partitions(
    spark, tmp_path
):
    ingest_batch(
        spark, tmp_path, quotes.DailyGexStream, *[quote(on=n) for n in (0, 29, 30)]
    )
    state_dir = tmp_path / "out/daily_gex"
    affected_partitions = {f"pull_date={day(30)}", "pull_date_month=2025-02-01"}
    files_before = data_files(state_dir)
    corrupt_files(
        [file for file in files_before if file.parent.name not in affected_partitions]
    )

    ingest_batch(
        spark, tmp_path, quotes.DailyGexStream, quote(on=30, hour=22, open_interest=7)
    )
    assert {
        file.parent.name for file in files_before ^ data_files(state_dir)
    } == affected_partitions
    specs = (quotes.DAILY_TOTALS, quotes.LATEST_QUOTES)
    totals_df, latest_df = (
        Table(spark, state_dir, spec).read_days([day(30)]) for spec in specs
    )
    assert values(totals_df, "call_oi") == [7, 100]
    assert values(latest_df, "open_interest") == [7]


def test_flow_stream_state_can_be_compacted_between_batches(spark, tmp_path):
    ingest_batch(spark, tmp_path, quotes.FlowAlertStream, quote())
    ingest_batch(
        spark, tmp_path, quotes.FlowAlertStream, quote(hour=22, open_interest=300)
    )
    assert (
        main(["compact", "--target", str(tmp_path / "out"), "--grace-hours", "0"]) == 0
    )
    (state_file,) = data_files(tmp_path / "out/flow_alerts/seen_quotes")
    assert values(spark.read.parquet(str(state_file)), "open_interest") == [300]
    alerts_df = ingest_batch(
        spark, tmp_path, quotes.FlowAlertStream, quote(on=1, open_interest=900)
    )
    assert values(alerts_df, "oi_delta_1d") == [600]


def test_new_bar_updates_atr_without_reading_old_partitions(spark, tmp_path):
    def catch_up(*day_offsets):
        new_bars = [
            vendor_bar(n, n + 1, bar_high=110.0 + 14 * (n == 90)) for n in day_offsets
        ]
        source = write_inputs(tmp_path / "in", vendor_bars=new_bars)
        bars.BarFactStream(spark, source, tmp_path / "out").catch_up()

    catch_up(*range(90))
    corrupt_files(
        [
            file
            for file in data_files(tmp_path / "out")
            if re.search("=2025-0[12]", str(file))
        ]
    )
    catch_up(90)
    april_df = spark.read.parquet(
        f"{tmp_path}/out/bar_indicators/bar_facts/*=2025-04-01"
    )
    assert values(april_df, "atr14", by="trade_date") == [20] * 5 + [21]


def test_closes_are_reconciled_when_external_metric_arrives_late(spark, tmp_path):
    def catch_up(**tables):
        source = write_inputs(tmp_path / "in", **tables)
        return bars.CloseReconciliationStream(
            spark, source, tmp_path / "out"
        ).catch_up()

    assert catch_up(vendor_bars=[vendor_bar(0, 1)]).isEmpty()
    close = {
        "ticker": "ABC",
        "metric_date": day(0),
        "metric": "daily_close",
        "outside_value": 100,
    }
    assert values(
        catch_up(outside_metrics=[{"observation_id": 1, **close}]), "status"
    ) == ["pass"]


def test_stream_ingests_json_files_and_skips_processed_files_on_restart(
    spark, tmp_path
):
    partition_dir = (
        tmp_path / f"in/chain_documents/provider=feed/pull_date={day(0)}/ticker=ABC"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "1_1000.json").write_text(document(1, entry())["payload"])
    (partition_dir / "2_2000.json").write_text("cut off; made up for the test")

    def catch_up():
        stream = documents.ChainStream(
            spark, tmp_path / "in", tmp_path / "out", files_per_batch=1
        )
        return stream.catch_up()

    assert collect_tuples(catch_up(), "doc_id strike") == [(1, 20)]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/rejected_documents"), "doc_id"
    ) == [2]
    files_before = data_files(tmp_path / "out")
    catch_up()
    assert data_files(tmp_path / "out") == files_before


def test_running_stream_waits_for_first_file(spark, tmp_path):
    (tmp_path / "in/chain_documents").mkdir(parents=True)
    stream = documents.LandingMonitor(spark, tmp_path / "in", tmp_path / "out")
    query = stream.start(every="1 second")
    try:
        partition_dir = (
            tmp_path / f"in/chain_documents/provider=feed/pull_date={day(0)}/ticker=ABC"
        )
        partition_dir.mkdir(parents=True)
        (tmp_path / "answer.json").write_text(document(1, entry())["payload"])
        (tmp_path / "answer.json").rename(partition_dir / "answer.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(stream.result(), "documents entries") == [(1, 1)]
