"""Tests that large tables are written and aggregated with few shuffles and unchanged results."""

import pytest

from strikemart.operators import skew
from strikemart.operators.chain import build_daily_chain
from strikemart.operators.merge import find_mismatched_groups
from strikemart.plans.chain_load import load_chain, open_chain
from strikemart.plans.restatement import (
    TickerDays,
    RestatedLayers,
    create_full_refresh_layers,
)
from strikemart.plans.run import start_run
from strikemart.queries import checks, common
from strikemart.queries.definitions import build_definition_sql
from strikemart.session import default_setting
from strikemart.sources import catalog, tables
from strikemart.sources.inputs import Inputs
from strikemart.streaming.documents import ChainStream
from tests.builders import (
    data_files,
    day,
    document,
    entry,
    position,
    quote,
    symbol,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql
from tests.plans import measure_shuffle_row_counts

DAYS, STRIKES = 4, 1500
CONTRACT_DAYS = DAYS * STRIKES


def contract(index):
    return symbol(1 + index / 8, "CP"[index % 2], day(60 + 30 * (index % 3)))


@pytest.fixture(scope="module")
def history():
    """Return a few days of quotes for one ticker, including a re-pull and an exact duplicate."""
    quotes = [
        quote(
            contract(n),
            offset,
            open_interest=1 + n * (offset + 7) % 997,
            gamma=1 / (n + offset + 3),
        )
        for offset in range(DAYS)
        for n in range(STRIKES)
    ]
    return [*quotes, quotes[0], quote(contract(1), 1, 22, open_interest=5)]


@pytest.fixture(autouse=True)
def history_counts_as_large(spark):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "16k"):
        yield


@pytest.fixture
def run(spark, tmp_path, history):
    source = write_inputs(
        tmp_path / "in", option_quotes=history, warrant_positions=[position()]
    )
    with start_run(spark, "test", source, tmp_path) as active_run:
        yield active_run


def run_sql_definition(run, name):
    return run_sql(build_definition_sql(name), run.inputs.folder.path)


def count_large_shuffles(spark, action):
    """Count the shuffles that write at least one day's worth of rows."""
    return sum(count >= STRIKES for count in measure_shuffle_row_counts(spark, action))


def test_date_ordered_history_is_written_with_one_shuffle_of_hashes(
    spark, tmp_path, history
):
    inputs = Inputs(spark, write_inputs(tmp_path / "in", option_quotes=history))
    assert count_large_shuffles(spark, lambda: open_chain(inputs, tmp_path)) == 1
    assert_same_rows(
        open_chain(inputs, tmp_path).read().drop("doc_id"),
        build_daily_chain(inputs.quotes),
    )


def test_unclustered_history_is_shuffled_once_and_written_to_few_files(spark, tmp_path):
    for file_index in range(12):
        quotes = [
            quote(contract(10 * file_index + n), offset)
            for offset in range(15)
            for n in range(11)
        ]
        inputs = Inputs(spark, write_inputs(tmp_path / "in", option_quotes=quotes))
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        assert count_large_shuffles(spark, lambda: open_chain(inputs, tmp_path)) == 1
    assert len(data_files(tmp_path / "chain")) < 2 * 15
    assert_same_rows(
        open_chain(inputs, tmp_path).read().drop("doc_id"),
        build_daily_chain(inputs.quotes),
    )


def test_unclustered_history_counts_as_grouped_when_output_files_are_full(
    spark, tmp_path, monkeypatch
):
    for file_index in range(12):
        quotes = [
            quote(contract(10 * file_index + n), offset)
            for offset in range(15)
            for n in range(10)
        ]
        inputs = Inputs(spark, write_inputs(tmp_path / "in", option_quotes=quotes))
    table = tables.Table.open(spark, tmp_path, catalog.CHAIN)
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        assert not table.is_grouped(inputs.quotes)
        monkeypatch.setattr(tables, "ROWS_OF_A_FULL_FILE", 10)
        assert table.is_grouped(inputs.quotes)
        chain = open_chain(inputs, tmp_path)
    assert_same_rows(chain.read().drop("doc_id"), build_daily_chain(inputs.quotes))


def test_large_batch_spanning_few_days_is_loaded_with_one_shuffle(spark, tmp_path):
    documents = [document(1, *[entry(contract(n), n) for n in range(STRIKES)], on=1)]
    source = write_inputs(
        tmp_path / "in", option_quotes=[quote()], chain_documents=documents
    )
    assert count_large_shuffles(spark, lambda: load_chain(spark, source, tmp_path)) == 1
    assert_same_rows(
        load_chain(spark, source, tmp_path),
        run_sql(build_definition_sql("chain_load"), source),
    )


def test_reading_streamed_chain_shuffles_only_upserted_contracts(
    spark, tmp_path, history
):
    documents = [
        document(
            offset,
            entry(contract(offset), 7),
            entry(contract(STRIKES)),
            on=offset,
            hour=20 + offset,
        )
        for offset in range(DAYS)
    ]
    source = write_inputs(
        tmp_path / "in", option_quotes=history, chain_documents=documents
    )
    chain = ChainStream(spark, source, tmp_path).catch_up()
    assert 0 < max(measure_shuffle_row_counts(spark, chain.collect)) < 20
    assert_same_rows(
        chain, run_sql(build_definition_sql("chain_stream_ingest"), source)
    )


def test_facts_are_built_and_restated_without_a_shuffle(spark, run):
    chain = open_chain(run.inputs, run.target)
    stale_days = spark.createDataFrame(
        [(day(1), "ABC")], "pull_date date, ticker string"
    )
    assert (
        count_large_shuffles(
            spark, lambda: create_full_refresh_layers(run, chain).facts
        )
        == 0
    )
    assert (
        count_large_shuffles(
            spark, lambda: RestatedLayers(run, chain, stale_days).facts
        )
        == 0
    )
    assert_same_rows(
        run.table(catalog.CONTRACT_FACTS).read(),
        run_sql_definition(run, "contract_facts"),
    )


SUMMARIES = [("snapshot", "daily_snapshot"), ("strike_gex", "strike_gex")]


@pytest.mark.parametrize(("layer", "name"), SUMMARIES)
def test_stored_facts_are_aggregated_with_one_shuffle(spark, run, layer, name):
    layers = create_full_refresh_layers(run, open_chain(run.inputs, run.target))
    assert count_large_shuffles(spark, lambda: getattr(layers, layer)) == 1
    assert_same_rows(getattr(layers, layer), run_sql_definition(run, name))


@pytest.mark.parametrize(("layer", "name"), SUMMARIES)
def test_skewed_stored_days_are_split_into_bands(
    run, tmp_path, monkeypatch, layer, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", STRIKES - 1)
    write_inputs(
        tmp_path / "in", option_quotes=[quote(contract(n), DAYS) for n in range(9)]
    )
    layers = create_full_refresh_layers(run, open_chain(run.inputs, run.target))
    unskewed, skewed = skew.split_skewed_groups(layers.facts, ["pull_date", "ticker"])
    assert (unskewed.count(), skewed.count()) == (9, CONTRACT_DAYS)
    assert_same_rows(getattr(layers, layer), run_sql_definition(run, name))


def test_unchanged_rows_are_compared_without_a_shuffle_and_not_written(
    spark, run, tmp_path
):
    flow = create_full_refresh_layers(run, open_chain(run.inputs, run.target)).flow
    keys = [(day(offset), "ABC") for offset in range(DAYS)]
    ticker_days = TickerDays(
        spark.createDataFrame(keys, "pull_date date, ticker string").hint("broadcast")
    )
    table = run.table(catalog.FLOW_PRESSURE)
    files_before = data_files(tmp_path / "flow_pressure")
    assert (
        count_large_shuffles(
            spark, lambda: ticker_days.restate_differences(table, flow)
        )
        == 0
    )
    assert data_files(tmp_path / "flow_pressure") == files_before


def test_group_comparison_detects_changed_values_moved_nulls_and_missing_or_duplicate_rows(
    spark,
):
    shared_rows = [("same", 1, 2), ("same", None, 3), ("doubled", 1, 1)]
    left_rows = [*shared_rows, ("value", 1, 2), ("null", None, 1), (None, 1, 1)]
    right_rows = [
        *reversed(shared_rows),
        ("value", 1, 3),
        ("null", 1, None),
        ("doubled", 1, 1),
    ]
    dfs = [
        spark.createDataFrame(rows, "key string, a int, b int")
        for rows in (left_rows, right_rows)
    ]
    mismatched_keys = {
        row.key for row in find_mismatched_groups(*dfs, ["key"]).collect()
    }
    assert mismatched_keys == {"value", "null", "doubled", None}


def test_quality_check_layers_use_five_shuffles_of_narrow_rows(spark, run):
    """Expect one shuffle each for quote hashes, snapshot, flow, chain keys and fact keys."""
    folder = run.inputs.folder.path
    assert (
        count_large_shuffles(spark, lambda: checks._options_under_test(spark, folder))
        == 5
    )


def test_partition_count_scales_with_quote_input_size(
    spark, tmp_path, history, monkeypatch
):
    folder = write_inputs(tmp_path, option_quotes=history)
    (file,) = data_files(tmp_path / "option_quotes.parquet")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        common, "QUOTE_BYTES_PER_TASK", file.stat().st_size // num_tasks + 1
    )
    assert (
        common.build_market_layers(spark, folder).facts.rdd.getNumPartitions()
        == num_tasks
    )
    write_inputs(tmp_path, option_quotes=history)
    assert (
        common.build_market_layers(spark, folder).facts.rdd.getNumPartitions()
        == 2 * num_tasks
    )
