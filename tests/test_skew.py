"""Skewed groups are distributed across tasks without changing results, and plans stay scalable."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from strikemart.operators.chain import build_daily_chain, strike_bucket_keys
from strikemart.operators.exposure import strike_gex
from strikemart.operators.findings import pull_findings
from strikemart.operators.reconciliation import reconcile
from strikemart.operators.skew import (
    aggregate_with_medians,
    fan_out_join,
    join_lookup,
    with_rank,
)
from strikemart.queries.common import build_position_layers
from strikemart.queries.definitions import build_definition_sql
from strikemart.queries.index import all_queries
from strikemart.session import default_setting
from strikemart.sources.inputs import INPUT_SCHEMAS, Inputs
from strikemart.sources.scratch import materialize
from tests.builders import (
    MONDAY,
    timestamp_at,
    day,
    fact,
    make_facts_df,
    make_df,
    quote,
    symbol,
    collect_tuples,
    values,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql
from tests.plans import query_shuffle_row_counts

QUERIES = all_queries()
SUMMARIES = ["strike_gex", "max_pain_by_expiry", "max_pain_nearest", "daily_snapshot"]


@pytest.fixture
def fixed_tasks(spark):
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture(scope="module")
def hot_day(tmp_path_factory):
    """Write one ticker-day with 2,400 contracts, two with 8, and one with a wide strike range."""
    rng = random.Random(2)
    strikes_by_day = {0: [10 + n / 30 for n in range(600)], 1: [20, 25], 2: [20, 25]}
    strikes_by_day[3] = range(5, 900, 45)
    quotes = [
        quote(
            symbol(strike, side, day(expiry)),
            day_offset,
            open_interest=rng.randrange(4),
            gamma=rng.choice([None, 2.0 ** -rng.randrange(20)]),
        )
        for day_offset, strikes in strikes_by_day.items()
        for strike in strikes
        for side in "CP"
        for expiry in (30, 60)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("hot"), option_quotes=quotes, warrant_positions=[]
    )


def largest_task_share(df):
    task_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    return max(Counter(task_ids).values()) / len(task_ids)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_executed_plan(df, capsys):
    """Run the query and return its final plan, in which a reused shuffle appears only once."""
    df.collect()
    return get_query_plan(df, capsys).partition("== Initial Plan ==")[0]


def count_quote_scans(plan):
    return len(re.findall(r"FileScan parquet \[[^]]*option_symbol", plan))


@pytest.mark.parametrize("name", SUMMARIES)
def test_summaries_match_sql_on_skewed_input(spark, hot_day, fixed_tasks, name):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(
            QUERIES[name](spark, hot_day), run_sql(build_definition_sql(name), hot_day)
        )


def test_skewed_day_is_cleaned_and_ranked_across_tasks(spark, hot_day, fixed_tasks):
    assert (
        largest_task_share(
            build_daily_chain(Inputs(spark, hot_day).quotes, strike_bucket_keys())
        )
        < 0.35
    )
    assert largest_task_share(QUERIES["strike_gex"](spark, hot_day)) < 0.35


@pytest.mark.parametrize("step", [0, 1e-9], ids=["equal", "alike"])
def test_similar_exposures_are_ranked_across_tasks(spark, fixed_tasks, step):
    rows = [fact(20 + n / 1000, gex_contribution=5 - n * step) for n in range(3000)]
    ranked_df = strike_gex(make_facts_df(spark, fact(1, gex_contribution=1e12), *rows))
    assert largest_task_share(ranked_df) < 0.35
    assert values(ranked_df, "gex_rank", by="strike") == list(range(1, 3002))


@pytest.mark.parametrize(
    "name", ["strike_gex", "max_pain_by_expiry", "daily_snapshot", "iv_smile_fit"]
)
def test_query_planning_triggers_no_jobs(spark, hot_day, name):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    QUERIES[name](spark, hot_day).explain()
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


def test_single_group_with_ties_is_ranked_across_tasks(spark, fixed_tasks):
    df = (
        spark.range(20_000)
        .toDF("strike")
        .withColumns({"key": lit("hot"), "size": lit(0)})
    )
    ranked_df = with_rank(df, ["key"], ["size", -col("strike")], "place")
    assert ranked_df.filter("place + strike = 20000").count() == 20_000
    assert largest_task_share(ranked_df) < 0.35


def test_ranking_shuffles_rows_twice_with_null_key_and_broadcast_disabled(spark):
    df = spark.range(20_000).withColumn("key", when(col("id") < 100, "small"))
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ranked_df = with_rank(df, ["key"], ["id"], "place")
        assert [
            count for count in query_shuffle_row_counts(ranked_df) if count > 10_000
        ] == [20_000] * 2
    assert values(ranked_df, "place", by="id") == [*range(1, 101), *range(1, 19_901)]


@pytest.mark.parametrize("threshold", ["1MB", "-1"])
def test_fan_out_join_distributes_skewed_ticker_across_tasks(
    spark, fixed_tasks, threshold
):
    ticker = when(col("id") == 0, "COLD").otherwise("HOT").alias("ticker")
    pull_date = date_add(lit(MONDAY), col("id").cast("int")).alias("pull_date")
    days_df = spark.range(21).select(ticker, pull_date)
    positions_df = spark.range(20_001).select(ticker, "id")
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        joined_df = fan_out_join(days_df, positions_df, ["ticker"])
        assert joined_df.count() == joined_df.distinct().count() == 20 * 20_000 + 1
        assert largest_task_share(joined_df) < 0.35


@pytest.mark.parametrize("threshold", ["1MB", "-1"])
def test_join_lookup_broadcasts_if_small_otherwise_uses_skew_join(
    spark, fixed_tasks, capsys, threshold
):
    df = spark.range(9000, numPartitions=8)
    df = df.withColumn("key", when(col("id") > 0, col("id") % 3000 > 0))
    lookup_df = df.filter("key").groupBy("key").count()
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold),
        default_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        default_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
    ):
        joined_df = join_lookup(df, lookup_df, ["key"])
        plan = get_executed_plan(
            joined_df.groupBy("key", "id").agg(F.max("count")), capsys
        )
        assert ("Broadcast" in plan, "skew=true" in plan) == (
            threshold == "1MB",
            threshold == "-1",
        )
        assert largest_task_share(joined_df) < 0.35
        assert (joined_df.count(), joined_df.filter("count = 8997").count()) == (
            9000,
            8997,
        )


def test_reconcile_uses_skew_join_with_broadcast_disabled(spark, fixed_tasks, capsys):
    metrics_df = spark.range(9000, numPartitions=8).select(
        col("id").cast("string").alias("ticker"),
        lit(MONDAY).alias("metric_date"),
        when(col("id") > 0, "max_pain").otherwise("pc_ratio").alias("metric"),
        lit(1.0).alias("mart_value"),
    )
    rule_rows = [
        {"rule_id": n, "metric": "max_pain", "source_name": f"site{n}"} for n in (1, 2)
    ]
    rules_df = make_df(spark, INPUT_SCHEMAS["reconciliation_rules"], rule_rows)
    observation = {
        "ticker": "1",
        "metric_date": MONDAY,
        "outside_value": 1.0,
        "received_at": timestamp_at(0),
    }
    observation |= {"observation_id": 1, **rule_rows[0]}
    external_df = make_df(spark, INPUT_SCHEMAS["outside_metrics"], [observation])
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        default_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
    ):
        reconciled_df = reconcile(metrics_df, external_df, rules_df)
        assert re.search(
            r"skew=true\) \[metric#\d+\]", get_executed_plan(reconciled_df, capsys)
        )
        assert (
            reconciled_df.count(),
            reconciled_df.filter("outside_value = 1").count(),
        ) == (2 * 8999, 1)


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(1)
    sizes = (1, 2, 3, 60_000, 60_001)
    groups = {str(n): [rng.lognormvariate(0, 3) for _ in range(n)] for n in sizes}
    groups["split"] = [0.0] * 30_000 + [1.0] * 30_000
    groups[None] = [4.0, 8.0]
    rows = [{"key": key, "x": x} for key, xs in groups.items() for x in [*xs, None]]
    rng.shuffle(rows)
    df = make_df(spark, "key string, x double", [*rows, {"key": "none"}])

    medians = dict(
        collect_tuples(
            aggregate_with_medians(df, ["key"], {"middle": "x"}), "key middle"
        )
    )
    assert medians.pop("none") is None
    expected = {key: statistics.median(xs) for key, xs in groups.items()}
    assert medians == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("occ_decode", 1),
        ("flow_pressure", 2),
        ("contract_lifecycle", 1),
        ("daily_snapshot", 5),
        ("max_pain_by_expiry", 5),
        ("gex_flip_alert", 6),
        ("bar_regime", 2),
        ("wilder_indicators", 2),
    ],
)
def test_layers_reuse_shuffles(spark, awkward, capsys, name, shuffles):
    """Quotes are shuffled once. Other shuffles move one row per strike, bucket, expiry or day."""
    df = QUERIES[name](spark, awkward)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            get_executed_plan(df, capsys).count("- Exchange hashpartitioning")
            == shuffles
        )


@pytest.mark.parametrize(
    "name",
    """strike_gex max_pain_by_expiry daily_snapshot iv_smile_fit position_monitor check_not_null
    check_relationship book_exposure max_pain_at_expiry""".split(),
)
def test_quotes_are_scanned_once(spark, awkward, capsys, name):
    assert (
        count_quote_scans(get_executed_plan(QUERIES[name](spark, awkward), capsys)) == 1
    )


@pytest.mark.parametrize("name", SUMMARIES)
def test_quotes_are_deduplicated_once_and_hash_aggregated(spark, hot_day, capsys, name):
    plan = get_executed_plan(QUERIES[name](spark, hot_day), capsys)
    assert len(re.findall(r"- Window \[row_number.*pull_ts_utc#\d+ DESC", plan)) == 1
    assert count_quote_scans(plan) == 1 and "SortAggregate" not in plan


def test_invalid_symbols_are_distributed_and_excluded_from_fact_shuffles(
    spark, tmp_path, fixed_tasks
):
    invalid_quotes = [quote(f"ABC?{n}") for n in range(900)]
    expiring_quotes = [quote(symbol(strike, expiry=day(3))) for strike in range(1, 101)]
    input_dir = write_inputs(
        tmp_path,
        option_quotes=[quote(), *invalid_quotes, *expiring_quotes],
        warrant_positions=[],
    )
    assert largest_task_share(QUERIES["occ_decode"](spark, input_dir)) < 0.35
    assert (
        max(query_shuffle_row_counts(QUERIES["put_call_ratio"](spark, input_dir))) == 1
    )


def test_top_flow_alerts_shuffle_only_latest_facts_per_contract(spark, tmp_path):
    contracts = [symbol(strike, expiry=day(900)) for strike in range(1, 11)]
    history = [
        quote(contract, offset, open_interest=150 * offset)
        for contract in contracts
        for offset in range(300)
    ]
    corrections = [
        quote(contracts[0], offset, 22, open_interest=0) for offset in (297, 298)
    ]
    input_dir = write_inputs(tmp_path, option_quotes=[*history, history[-1]])
    write_inputs(tmp_path, option_quotes=corrections, warrant_positions=[])

    alerts_df = QUERIES["top_flow_alerts"](spark, input_dir)
    *quote_row_counts, day_row_count = sorted(query_shuffle_row_counts(alerts_df))
    assert day_row_count == 300 + len(corrections) and 0 < sum(
        quote_row_counts
    ) < 10 * len(contracts)
    assert collect_tuples(alerts_df, "strike oi_delta_1d") == [
        (1, 450),
        *[(n, 150) for n in (2, 3, 4, 5)],
    ]


def test_findings_scan_each_table_once(spark, awkward, capsys):
    layers = build_position_layers(spark, awkward, lambda _, df: materialize(df))
    plan = get_query_plan(
        pull_findings(layers.chain, layers.facts, layers.flow), capsys
    )
    assert plan.count("FileScan") == 3


def test_dashboard_scans_positions_once(spark, awkward, capsys):
    plan = get_query_plan(QUERIES["dashboard"](spark, awkward), capsys)
    assert plan.count("FileScan parquet [position_id") == 1


@pytest.mark.parametrize(
    "name", ["position_monitor", "reconcile", "implied_vs_realized"]
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward), capsys)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_summary_prunes_unused_columns(spark, awkward, capsys):
    plan = get_query_plan(QUERIES["oi_totals"](spark, awkward), capsys)
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) == 6
