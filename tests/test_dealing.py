"""Tests that a full refresh repartitions once and writes rows from the tasks that compute them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from strikemart.operators import dealing, skew
from strikemart.operators.contracts import month_end_facts
from strikemart.operators.findings import pull_findings
from strikemart.operators.indicators import RegimeSettings
from strikemart.operators.positions import compute_contract_marks
from strikemart.plans.chain_load import open_chain
from strikemart.plans.marts import build_bar_mart
from strikemart.plans.restatement import create_full_refresh_layers
from strikemart.plans.run import start_run
from strikemart.queries import checks
from strikemart.queries.definitions import build_definition_sql
from strikemart.schemas import POSITIONS
from strikemart.session import default_setting
from tests.builders import (
    data_files,
    day,
    fact,
    make_facts_df,
    make_df,
    position,
    quote,
    symbol,
    values,
    vendor_bar,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql
from tests.plans import measure_shuffle_row_counts

DAYS, STRIKES, HOLDERS = (0, 1, 30, 31), 800, 300


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(dealing, "ROWS_PER_SHARE", 100)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "16k"):
        yield


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write two months of data: a large ticker with gaps and many positions, and a small one with none."""
    quotes = [
        quote(
            symbol(1 + n, expiry=day(90)),
            offset,
            open_interest=1 + n * offset,
            volume=n,
            theo=n + offset,
        )
        for offset in DAYS
        for n in range(STRIKES)
        if (n + offset) % 7
    ]
    quotes += [
        quote(symbol(root="XYZ", expiry=day(90)), offset, ticker="XYZ")
        for offset in DAYS
    ]
    positions = [
        position(f"p{n}", warrant_strike=n % 20 or None, warrant_expiry=day(90))
        for n in range(HOLDERS)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("in"), option_quotes=quotes, warrant_positions=positions
    )


@pytest.fixture
def layers(spark, source, tmp_path):
    with start_run(spark, "test", source, tmp_path) as run:
        yield create_full_refresh_layers(run, open_chain(run.inputs, run.target))


def test_flow_is_shuffled_once_and_contract_layers_match_expected_rows(
    spark, source, layers
):
    assert (
        sum(
            count > STRIKES
            for count in measure_shuffle_row_counts(spark, lambda: layers.flow)
        )
        == 1
    )
    assert_same_rows(
        layers.flow, run_sql(build_definition_sql("flow_pressure"), source)
    )
    assert_same_rows(
        layers.findings, pull_findings(layers.chain, layers.facts, layers.flow)
    )
    month_ends = layers.month_ends
    assert_same_rows(
        month_ends, month_end_facts(layers.facts).select(*month_ends.columns)
    )


def test_position_level_rows_are_written_without_a_shuffle(
    spark, source, layers, tmp_path
):
    layer_tables = {
        "monitor": "position_monitor",
        "mtm": "position_mtm",
        "dashboard": "dashboard",
    }
    layers.build("alerts", "iv_percentile", "flow_summary")
    assert (
        max(measure_shuffle_row_counts(spark, lambda: layers.build(*layer_tables)))
        < HOLDERS
    )
    for layer, name in layer_tables.items():
        assert_same_rows(
            getattr(layers, layer), run_sql(build_definition_sql(name), source)
        )
        assert len(data_files(tmp_path / name)) <= 2 * len(DAYS)


def test_marks_use_first_symbol_per_day_with_one_shuffle(spark):
    facts = [
        fact(on=offset, option_symbol=symbol(root=root), mid_price=price + offset)
        for root, price in (("ABD", 100), ("ABC", 0))
        for offset in range(20)
    ]
    marks = compute_contract_marks(
        make_facts_df(spark, *facts), make_df(spark, POSITIONS, [position()])
    )
    assert [
        count for count in measure_shuffle_row_counts(spark, marks.collect) if count > 1
    ] == [len(facts)]
    assert values(marks, "prior_mark", by="pull_date") == [None, *range(19)]


@pytest.mark.parametrize("size", [8000, 24_000])
def test_partitions_have_bounded_size_and_few_buckets_despite_ticker_skew(spark, size):
    ticker = expr(
        "CASE id % 4 WHEN 0 THEN 'HOT' WHEN 1 THEN NULL ELSE string(id div 20) END"
    )
    df = spark.range(size).withColumn("ticker", ticker)
    repartitioned = dealing.make_ticker_partitioner(df)(df, ["ticker", "id"])
    task_buckets = repartitioned.select(
        spark_partition_id().alias("task"), dealing.ticker_hash_bucket() % 4
    )
    rows_per_file = task_buckets.groupBy(*task_buckets.columns).count()
    task_sizes = values(
        rows_per_file.groupBy("task").agg(F.sum("count").alias("size")), "size"
    )
    assert sum(task_sizes) == size and max(task_sizes) < 2 * skew.ROWS_PER_TASK
    assert rows_per_file.count() < len(task_sizes) + 4


@pytest.mark.parametrize(
    ("gap", "shuffles"), [(1, 1), (30, 2)], ids=["months", "years"]
)
def test_bar_layers_are_reshuffled_only_for_long_history(
    spark, tmp_path, gap, shuffles
):
    bars = [
        vendor_bar(
            gap * bar_index,
            gap * bar_index + 1,
            90 + (n + bar_index * bar_index) % 41,
            ticker=f"T{n}",
        )
        for n in range(30)
        for bar_index in range(65)
    ]
    reference_tables = {"market_holidays": [], "macro_events": [], "instruments": []}
    source = write_inputs(tmp_path / "in", vendor_bars=bars, **reference_tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    build_bar_mart(spark, source, tmp_path, RegimeSettings(atr_period=5))
    results = []

    def exclude_quality_checks_from_metrics(step):
        if step.target_table == "bar_test_results":
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    def rebuild():
        results.append(
            build_bar_mart(
                spark, source, tmp_path, on_step=exclude_quality_checks_from_metrics
            )
        )

    assert (
        sum(
            count > len(bars) / 2
            for count in measure_shuffle_row_counts(spark, rebuild)
        )
        == 2 * shuffles
    )
    assert_same_rows(*results, run_sql(build_definition_sql("bar_regime"), source))


def test_quality_check_layers_sort_flow_in_fixed_size_partitions(spark, source):
    check_layers = checks._options_under_test(spark, source)
    assert (
        check_layers.flow.rdd.getNumPartitions()
        == check_layers.chain.count() // skew.ROWS_PER_TASK + 1
    )
    assert_same_rows(
        check_layers.flow_summary, run_sql(build_definition_sql("flow_summary"), source)
    )
