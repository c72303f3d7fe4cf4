"""Tests that summary sort stages scale with quote volume by adding tasks, not enlarging them."""

import re

import pytest

from strikemart.operators import skew
from strikemart.queries import common
from strikemart.queries.definitions import build_definition_sql
from strikemart.queries.index import all_queries
from strikemart.session import default_setting, estimated_bytes
from strikemart.sources.inputs import Inputs
from tests.compare import assert_same_rows, run_sql

PAYOUT_SORT_KEYS = {"pull_date, ticker, expiry, band", "pull_date, ticker, expiry"}
EXPECTED_SORT_KEYS = {
    "gex_flip_alert": {*PAYOUT_SORT_KEYS, "ticker"},
    "gex_trend": {*PAYOUT_SORT_KEYS, "ticker"},
    "latest_gex_trend": {*PAYOUT_SORT_KEYS, "ticker"},
    "reconcile": {*PAYOUT_SORT_KEYS, "ticker, metric_date, metric, source_name"},
    "max_pain_at_expiry": PAYOUT_SORT_KEYS,
}
FULLY_SIZED_QUERIES = [
    "daily_snapshot",
    "gex_trend",
    "latest_gex_trend",
    "max_pain_at_expiry",
]


@pytest.mark.parametrize("name", EXPECTED_SORT_KEYS)
def test_sort_partition_count_scales_with_input_size(
    spark, awkward, monkeypatch, capsys, name
):
    input_bytes = estimated_bytes(Inputs(spark, awkward).quotes)
    bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 12)
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", bytes_per_task)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        df = all_queries()[name](spark, awkward)
        df.explain()
        assert_same_rows(df, run_sql(build_definition_sql(name), awkward))
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    repartition_keys = re.findall(
        rf"hashpartitioning\((.*), {input_bytes // bytes_per_task + 1}\), REPARTITION_BY_NUM",
        plan,
    )
    assert EXPECTED_SORT_KEYS[name] <= set(repartition_keys)


@pytest.mark.parametrize("name", FULLY_SIZED_QUERIES)
def test_no_shuffle_uses_session_default_partition_count(
    spark, awkward, monkeypatch, capsys, name
):
    input_bytes = estimated_bytes(Inputs(spark, awkward).quotes)
    bytes_per_task = input_bytes // (spark.sparkContext.defaultParallelism + 12)
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(common, "QUOTE_BYTES_PER_TASK", bytes_per_task)
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        df = all_queries()[name](spark, awkward)
        assert_same_rows(df, run_sql(build_definition_sql(name), awkward))
        df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    partition_counts = re.findall(
        r"- Exchange hashpartitioning\(.*, (\d+)\), [A-Z_]+,", plan
    )
    assert set(map(int, partition_counts)) == {input_bytes // bytes_per_task + 1}
    assert plan.count("FileScan") == 1


def test_latest_gex_trend_sorts_by_ticker_once(spark, awkward, capsys):
    all_queries()["latest_gex_trend"](spark, awkward).explain()
    assert capsys.readouterr().out.count("- Sort [ticker#") == 1
