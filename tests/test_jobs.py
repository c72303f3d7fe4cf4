"""Test batch job output after an initial run, a rerun and a failed run."""

import json
import re
import shutil
from datetime import date
from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import col, when

from strikemart.cli import main
from strikemart.operators.indicators import RegimeSettings
from strikemart.plans.bar_load import load_bars
from strikemart.plans.briefing import read_briefing, read_latest
from strikemart.plans.calendar_load import load_calendar
from strikemart.plans.chain_load import audit_documents, backfill_chain, load_chain
from strikemart.plans.marts import build_bar_mart, build_options_mart, read_step_log
from strikemart.plans.recovery import recover_loads
from strikemart.plans.refresh import refresh_snapshot
from strikemart.plans.spot_fallback import mend_spots
from strikemart.queries import reports
from strikemart.queries.definitions import build_definition_sql
from strikemart.sources import catalog, lineage
from strikemart.sources.inputs import INPUT_SCHEMAS, Inputs
from strikemart.sources.tables import Table
from strikemart.streaming.documents import ChainStream
from tests.builders import (
    data_files,
    day,
    document,
    entry,
    position,
    quote,
    corrupt_files,
    symbol,
    collect_tuples,
    values,
    vendor_bar,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql

OPTION_LAYERS = [
    catalog.CONTRACT_FACTS,
    catalog.STRIKE_GEX,
    catalog.DAILY_SNAPSHOT,
    catalog.GEX_TREND,
    catalog.GEX_FLIP_ALERT,
    catalog.ATM_IV,
    catalog.IV_PERCENTILE,
    catalog.FLOW_PRESSURE,
    catalog.FLOW_SUMMARY,
    catalog.POSITION_MONITOR,
    catalog.POSITION_MTM,
    catalog.POSITION_LIFECYCLE,
    catalog.DASHBOARD,
]


def read_table(spark, target, spec):
    return Table(spark, target, spec).read()


def patch_failing_writes(spec, error_type=OSError):
    original_write = Table._write

    def write_or_fail(table, *args, **kwargs):
        if table.spec is spec:
            raise error_type("disk full")
        original_write(table, *args, **kwargs)

    return mock.patch.object(Table, "_write", write_or_fail)


@pytest.fixture
def landing(tmp_path):
    """Write two days of history, plus documents for an older day, the latest day and a new day."""
    history = [
        quote(on=0),
        quote(on=0, ticker="XYZ"),
        quote(on=1),
        quote(symbol(30), on=1),
    ]
    documents = [
        document(1, entry(open_interest=1), on=0),
        document(2, entry(open_interest=2), on=1, hour=9),
        document(3, entry(open_interest=0), entry(open_interest=3), on=2),
        document(4, on=2, payload="<html>made up for the test</html>"),
    ]
    return write_inputs(
        tmp_path / "in", option_quotes=history, chain_documents=documents
    )


def test_daily_load_is_idempotent_and_writes_only_affected_partitions(
    spark, landing, tmp_path
):
    target = tmp_path / "mart"
    first_result = load_chain(spark, landing, target).toArrow()
    oldest_files = set(target.glob(f"chain/*/pull_date={day(0)}/*.parquet"))
    second_result = load_chain(spark, landing, target)

    assert_same_rows(second_result, first_result)
    assert values(second_result, "open_interest", by="pull_date strike") == [
        100,
        100,
        2,
        100,
        3,
    ]
    assert oldest_files and oldest_files <= data_files(target)
    assert values(read_table(spark, target, catalog.REJECTED_DOCUMENTS), "doc_id") == [
        4
    ]
    log_df = read_table(spark, target, catalog.LOAD_LOG).filter(
        "target_table = 'chain'"
    )
    records = collect_tuples(log_df, "run_status rows_ingested", by="started_at")
    assert records == [("SUCCESS", 2), ("SUCCESS", 0)]


def test_load_chain_without_history(spark, tmp_path):
    source = write_inputs(tmp_path / "in", chain_documents=[document(1, entry())])
    assert values(load_chain(spark, source, tmp_path / "mart"), "strike") == [20]


def test_backfill_updates_only_late_arriving_rows(spark, landing, tmp_path):
    for _ in range(2):
        report_df = backfill_chain(spark, landing, tmp_path)
        assert collect_tuples(report_df, "outcome old_open_interest open_interest") == [
            ("replaced", 100, 1)
        ]
        assert_same_rows(
            read_table(spark, tmp_path, catalog.BACKFILL_OUTCOMES), report_df
        )
        chain_df = read_table(spark, tmp_path, catalog.CHAIN)
        assert values(chain_df, "open_interest", by="pull_date ticker") == [
            1,
            100,
            100,
            100,
        ]


def test_audit_records_have_unique_job_ids_and_include_config(spark, landing, tmp_path):
    for _ in range(2):
        audit_documents(spark, landing, tmp_path)
    log = (
        read_table(spark, tmp_path, catalog.LOAD_LOG)
        .filter("source_name = 'feed'")
        .collect()
    )
    assert len({record.job_id for record in log}) == len(log) == 8
    assert all(record.started_at <= record.completed_at for record in log)
    assert {json.loads(record.config_json)["ticker"] for record in log} == {"ABC"}


@pytest.mark.parametrize("failing", [catalog.CONTRACT_FACTS, catalog.DAILY_SNAPSHOT])
def test_refresh_removes_stale_facts_and_recovers_from_failure(
    spark, tmp_path, failing
):
    history = [quote(on=0), quote(on=1), quote(on=2), quote(on=2, ticker="XYZ")]
    zero_oi_docs = [document(n, entry(open_interest=0), on=n, hour=22) for n in (1, 2)]
    source = write_inputs(
        tmp_path / "in", option_quotes=history, chain_documents=[], warrant_positions=[]
    )
    target = tmp_path / "mart"
    assert refresh_snapshot(spark, source, target).isEmpty()
    unaffected_files = {
        file for file in data_files(target) if f"pull_date={day(0)}" in file.parts
    }

    write_inputs(tmp_path / "in", chain_documents=zero_oi_docs)
    with patch_failing_writes(failing), pytest.raises(OSError):
        refresh_snapshot(spark, source, target)
    report_df = refresh_snapshot(spark, source, target)

    report_rows = collect_tuples(
        report_df, "pull_date old_facts old_spot new_facts new_spot"
    )
    assert report_rows == [(day(1), 1, 20, 0, None), (day(2), 1, 20, 0, None)]
    assert_same_rows(
        read_table(spark, target, catalog.RESTATED_DAYS).drop("refresh_id"), report_df
    )
    for spec in (catalog.CONTRACT_FACTS, catalog.DAILY_SNAPSHOT):
        ticker_days = collect_tuples(
            read_table(spark, target, spec), "pull_date ticker"
        )
        assert ticker_days == [(day(0), "ABC"), (day(2), "XYZ")]
    assert len(unaffected_files) == 3 and unaffected_files <= data_files(target)


def test_refresh_picks_up_changes_from_all_chain_writers(spark, tmp_path):
    def make_source(offset):
        tables = {
            "chain_documents": [document(offset, entry(), on=offset)],
            "warrant_positions": [],
        }
        return write_inputs(tmp_path / f"day{offset}", **tables)

    target = tmp_path / "mart"
    refresh_snapshot(spark, make_source(1), target)
    load_chain(spark, make_source(3), target)
    backfill_chain(spark, make_source(0), target)
    ChainStream(spark, make_source(2), target).catch_up()
    report_df = refresh_snapshot(spark, make_source(4), target)

    assert values(report_df, "pull_date") == [day(n) for n in (0, 2, 3, 4)]
    for spec in (catalog.CONTRACT_FACTS, catalog.DAILY_SNAPSHOT):
        assert values(read_table(spark, target, spec), "pull_date") == [
            day(n) for n in range(5)
        ]


def test_load_log_records_killed_run_and_successful_retry(spark, landing, tmp_path):
    with patch_failing_writes(catalog.CHAIN, SystemExit), pytest.raises(SystemExit):
        load_chain(spark, landing, tmp_path)
    unfinished = collect_tuples(
        reports.load_retry_plan(spark, tmp_path), "target_table last_status"
    )
    assert unfinished == [("chain", "RUNNING"), ("load_chain", "RUNNING")]

    load_chain(spark, landing, tmp_path)
    health_df = reports.load_health(spark, tmp_path).filter(
        "target_table = 'load_chain'"
    )
    assert tuple(health_df.groupBy().sum("running", "succeeded").first()) == (1, 1)


def test_recovery_retries_failed_and_interrupted_loads(spark, tmp_path):
    def make_job(offset, status="FAILED"):
        base = {
            "source_name": "feed",
            "target_table": "chain",
            "config_json": '{"ticker":"ABC"}',
        }
        return {
            **base,
            "job_id": f"{status}-{offset}",
            "run_date": day(offset),
            "run_status": status,
        }

    resent_docs = [document(1, entry(), entry(), entry(symbol(30))), document(2, on=1)]
    resent_docs += [
        document(3, on=2, payload="made up for the test"),
        document(4, entry(), on=4),
    ]
    source = write_inputs(
        tmp_path / "in",
        ingestion_jobs=[*map(make_job, range(5)), make_job(4, "SUCCESS")],
        option_quotes=[quote(), quote(symbol(40)), quote(on=9)],
        chain_documents=[*resent_docs, document(5, entry(), on=3, provider="other")],
    )
    with patch_failing_writes(catalog.CHAIN), pytest.raises(OSError):
        recover_loads(spark, source, tmp_path)
    assert (
        read_table(spark, tmp_path, catalog.LOAD_LOG)
        .filter("run_status = 'RUNNING'")
        .count()
        == 4
    )

    report_df = recover_loads(spark, source, tmp_path)
    assert collect_tuples(
        report_df, "run_date run_status rows_ingested attempts still_open chain_rows"
    ) == [
        (day(0), "SUCCESS", 2, 3, False, 3),
        (day(1), "SUCCESS", 0, 3, False, 0),
        (day(2), "FAILED", 0, 3, True, 0),
        (day(3), "FAILED", 0, 3, True, 0),
    ]
    assert values(
        read_table(spark, tmp_path, catalog.REJECTED_DOCUMENTS), "doc_id"
    ) == [3]


def test_bar_load_is_insert_only_and_idempotent(spark, tmp_path):
    target = tmp_path / "mart"

    def run_load(name, *bars, **options):
        source = write_inputs(tmp_path / name, vendor_bars=list(bars))
        return load_bars(spark, source, target, **options)

    assert run_load("first", vendor_bar(0, 1, close=None))[1:] == (1, 1)
    revised_bars = [
        vendor_bar(n, 2, close) for n, close in {0: 7, 1: 8, 2: 6, -6: 9}.items()
    ]
    assert run_load("second", *revised_bars)[1:] == (1, 2)
    files_before = data_files(target / "bars")
    assert run_load("again", *revised_bars)[1:] == run_load("empty")[1:] == (0, 2)
    assert data_files(target / "bars") == files_before
    extended_load = run_load("deeper", *revised_bars, lookback_days=8)
    assert values(extended_load.bars, "close", by="trade_date") == [9, None, 8]


def test_invalid_inputs_leave_stored_calendar_unchanged(spark, awkward, tmp_path):
    target = tmp_path / "mart"
    load_calendar(spark, awkward, target)
    assert values(
        read_table(spark, target, catalog.UNKNOWN_EVENT_TYPES), "bad_value"
    ) == ["", "fomc"]

    duplicates = [{"holiday_date": day(0)}] * 2
    invalid_source = write_inputs(
        tmp_path / "in", market_holidays=duplicates, macro_events=[{}]
    )
    with pytest.raises(ValueError, match="repeated holiday dates") as exc_info:
        load_calendar(spark, invalid_source, target)
    assert "events without a date" in str(exc_info.value)
    assert read_table(spark, target, catalog.HOLIDAYS).count() == 4


@pytest.fixture(scope="module")
def marts(spark, awkward, tmp_path_factory):
    """Build both marts in one directory, each with a failed run and then a successful retry."""
    target = tmp_path_factory.mktemp("marts")
    for command, spec in {
        "options-mart": catalog.GEX_TREND,
        "bar-mart": catalog.BAR_FACTS,
    }.items():
        arguments = [command, "--source", awkward, "--target", str(target)]
        with patch_failing_writes(spec), pytest.raises(OSError):
            main(arguments)
        assert main(arguments) == 0
    return target


def test_run_fails_fast_and_logs_error(spark, marts):
    log_df = read_table(spark, marts, catalog.LOAD_LOG)
    failures = collect_tuples(
        log_df.filter("run_status = 'FAILED'"), "target_table error_message"
    )
    steps = ["bar_facts", "bar_mart", "gex_trend", "options_mart"]
    assert failures == [(step, "OSError: disk full") for step in steps]
    assert log_df.filter("target_table IN ('dashboard', 'bar_regime')").count() == 2


@pytest.mark.parametrize(
    "spec",
    [*OPTION_LAYERS, catalog.BAR_FACTS, catalog.BAR_REGIME],
    ids=lambda spec: spec.name,
)
def test_layers_match_reference_sql_after_restart(spark, awkward, marts, spec):
    expected = run_sql(build_definition_sql(spec.name, chain="chain_load"), awkward)
    assert_same_rows(read_table(spark, marts, spec), expected)


def test_briefing_reads_mart_without_modifying_it(spark, awkward, marts):
    paths_before = set(marts.rglob("*"))
    expected = run_sql(
        build_definition_sql("daily_briefing", chain="chain_load"), awkward
    )
    assert_same_rows(read_briefing(spark, marts, date(2026, 4, 23)), expected)
    assert set(marts.rglob("*")) == paths_before


def test_restart_skips_completed_steps_and_logs_row_counts(spark, marts):
    log = read_step_log(spark, marts).collect()
    first_run, second_run = (
        {(r.mart, r.step): r for r in log if r.run_no == n} for n in (1, 2)
    )
    assert len(second_run) == 20 and len(log) == len(first_run) + len(second_run)
    for step, retry_record in second_run.items():
        already_completed = step in first_run and first_run[step].run_status != "FAILED"
        assert retry_record.run_status == (
            "SKIPPED" if already_completed else "SUCCESS"
        )
    row_counts = {r.step: r.rows_ingested for r in log if r.run_status == "SUCCESS"}
    for table, step in lineage.STEP_NAMES.items():
        assert (
            row_counts[step]
            == read_table(spark, marts, catalog.get_table_spec(table)).count()
        )
    assert not any(r.rows_ingested for r in log if r.run_status != "SUCCESS")


def test_step_reruns_when_any_dependency_changes(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "mart"
    write_inputs(source, **dict.fromkeys(INPUT_SCHEMAS, []))

    def run_and_get_steps(*settings, **tables):
        executed_steps = set()

        def record_step(step):
            log_df = read_table(spark, target, catalog.LOAD_LOG).filter(
                col("job_id") == step.job_id
            )
            if step.target_table == "bar_regime":
                assert collect_tuples(log_df, "run_status completed_at") == [
                    ("RUNNING", None)
                ]
            executed_steps.add(step.target_table)

        build_bar_mart(
            spark,
            write_inputs(source, **tables),
            target,
            *settings,
            on_step=record_step,
        )
        return executed_steps

    derived_steps = {"bar_facts", "bar_regime", "bar_test_results"}
    assert run_and_get_steps() == {"calendar", "bars", *derived_steps}
    assert run_and_get_steps() == set()
    assert run_and_get_steps(vendor_bars=[vendor_bar(0, 1)]) == {"bars", *derived_steps}
    holiday = {"holiday_date": day(0)}
    assert run_and_get_steps(market_holidays=[holiday]) == {
        "calendar",
        "bar_test_results",
    }
    Table.open(spark, target, catalog.BAR_FACTS).rewrite(None, lambda df: df.limit(0))
    assert (
        run_and_get_steps()
        == run_and_get_steps(RegimeSettings(atr_period=2))
        == derived_steps
    )


def test_catalog_profiles_tables_without_modifying_them(spark, marts):
    files_before = data_files(marts)
    assert main(["catalog", "--target", str(marts)]) == 0
    changed_tables = {
        file.relative_to(marts).parts[0] for file in files_before ^ data_files(marts)
    }
    assert changed_tables == {"catalog_tables", "catalog_columns", "ingestion_jobs"}
    tables = {
        row.table_name: row
        for row in read_table(spark, marts, catalog.CATALOG_TABLES).collect()
    }
    assert len(tables) == 17 and tables["bar_facts"].built_from == ["bar_load"]
    assert tables["position_mtm"].key_columns == ["position_id", "pull_date"]

    profiles = read_table(spark, marts, catalog.CATALOG_COLUMNS).collect()
    for table, name in lineage.PUBLISHED.items():
        df = read_table(spark, marts, catalog.get_table_spec(table)).drop("doc_id")
        table_profiles = [row for row in profiles if row.table_name == name]
        relation = duckdb.from_arrow(df.toArrow())
        assert sorted(row[1:3] for row in table_profiles) == sorted(df.dtypes)
        for _, column, dtype, *stats in table_profiles:
            quoted_col = f'"{column}"'
            numeric_expr = (
                quoted_col if dtype in ("int", "bigint", "double") else "NULL"
            )
            date_exprs = {
                "date": quoted_col,
                "timestamp": f"make_timestamp(epoch_us({quoted_col}))::DATE",
            }
            date_expr = date_exprs.get(dtype, "NULL")
            count_sql = f"count(*), count(*) - count({quoted_col}), count(DISTINCT {quoted_col})"
            min_max_sql = f"min({numeric_expr}), max({numeric_expr}), min({date_expr}), max({date_expr})"
            expected = list(
                relation.aggregate(f"{count_sql}, {min_max_sql}").fetchall()[0]
            )
            expected[2] = (
                None if dtype == "double" else pytest.approx(expected[2], rel=0.03)
            )
            assert stats == expected


def test_writes_json_scorecard_per_mart(awkward, marts):
    arguments = [
        "--source",
        awkward,
        "--target",
        str(marts),
        "--as-of",
        "2025-02-16T12:00",
    ]
    assert main(["scorecard", *arguments]) == 0
    freshness = {}
    for mart in ("options", "bars"):
        scorecard = json.loads((marts / "scorecards" / f"{mart}.json").read_text())
        statuses = {
            control["control_class"]: control["status"]
            for control in scorecard["controls"]
        }
        assert len(statuses) == 8
        freshness[mart] = statuses["freshness"]
    assert freshness == {"options": "fail", "bars": "warn"}


@pytest.mark.parametrize(
    ("name", "scored"), [("gex_flip", "true"), ("gamma", "role = 'fill'")]
)
def test_saved_model_reproduces_predictions_from_training_run(
    spark, marts, tmp_path, name, scored
):
    options = [
        "--target",
        str(marts),
        "--model",
        f"{tmp_path}/model",
        "--start",
        str(day(21)),
    ]
    for command in ("train", "predict"):
        assert main([command, name, *options, "--output", f"{tmp_path}/{command}"]) == 0
    actual_df = spark.read.parquet(f"{tmp_path}/predict")
    expected_df = spark.read.parquet(f"{tmp_path}/train").filter(
        f"pull_date >= '{day(21)}' AND {scored}"
    )
    assert not actual_df.isEmpty()
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def assert_equals_full_build(spark, target, source, rebuild_dir):
    """Assert that the mart matches a full rebuild from a copy of its chain and spot fallbacks."""
    for name in ("chain", "loaded_documents", "spot_fallbacks"):
        for path in [
            *target.glob(f"{name}/**/*"),
            *target.glob(f"_tables/{name}.[li]*"),
        ]:
            if path.is_file():
                dest_path = rebuild_dir / path.relative_to(target)
                dest_path.parent.mkdir(parents=True, exist_ok=True)
                shutil.copy(path, dest_path)
    build_options_mart(spark, source, rebuild_dir)
    for spec in [*OPTION_LAYERS, catalog.OPTIONS_TESTS, catalog.LATEST_DAYS]:
        assert_same_rows(
            read_table(spark, target, spec), read_table(spark, rebuild_dir, spec)
        )


def assert_matches_reference(spark, target, source, *definition_args):
    for spec in OPTION_LAYERS:
        expected = run_sql(build_definition_sql(spec.name, *definition_args), source)
        assert_same_rows(read_table(spark, target, spec), expected)
    expected = run_sql(
        build_definition_sql("options_mart_tests", *definition_args), source
    )
    assert_same_rows(read_table(spark, target, catalog.OPTIONS_TESTS), expected)


def test_failed_incremental_run_completes_on_retry(spark, awkward, marts, tmp_path):
    target = shutil.copytree(marts, tmp_path / "mart")
    overrides = {
        name: f"later_{name}" for name in ("chain_documents", "warrant_positions")
    }
    with patch_failing_writes(catalog.FLOW_SUMMARY), pytest.raises(OSError):
        build_options_mart(spark, Inputs(spark, awkward, **overrides), target)
    build_options_mart(spark, Inputs(spark, awkward, **overrides), target)
    assert_matches_reference(spark, target, awkward, "twice_loaded_chain", True)
    assert_equals_full_build(
        spark, target, Inputs(spark, awkward, **overrides), tmp_path / "full"
    )


def test_cli_test_command_detects_corrupted_tables(spark, awkward, marts, tmp_path):
    target = shutil.copytree(marts, tmp_path / "mart")
    corrupted_spot = when(col("ticker") != "ONE", col("spot"))
    for spec in (catalog.DASHBOARD, catalog.CONTRACT_FACTS):
        table = Table.open(spark, target, spec)
        table.rewrite(
            [day(10), day(13)], lambda df: df.withColumn("spot", corrupted_spot)
        )
    null_count = (
        read_table(spark, target, catalog.CONTRACT_FACTS)
        .filter("ticker = 'ONE'")
        .count()
    )
    monitor = Table.open(spark, target, catalog.POSITION_MONITOR)
    ticker_count = (
        monitor.read()
        .filter(col("pull_date") == day(10))
        .select("ticker")
        .distinct()
        .count()
    )
    monitor.rewrite([day(10)], lambda df: df.filter(col("pull_date") != day(10)))

    assert (
        main(
            [
                "test",
                "--target",
                str(target),
                "--source",
                awkward,
                "--as-of",
                str(day(9)),
            ]
        )
        == 0
    )
    failed_df = read_table(spark, target, catalog.AUDIT_RESULTS).filter(
        "status = 'fail'"
    )
    assert collect_tuples(failed_df, "table_name test_name failures") == [
        ("contract_facts", "not_null", null_count),
        ("dashboard", "not_null", 2),
        ("position_monitor", "complete", ticker_count),
    ]
    failure_counts = dict(
        collect_tuples(
            read_table(spark, target, catalog.OPTIONS_TESTS), "test_name failures"
        )
    )
    assert failure_counts["keys_not_null"] == null_count


def test_multi_month_restatement_rewrites_only_changed_partitions(spark, tmp_path):
    call_symbol = symbol(expiry=day(300))
    target = tmp_path / "mart"
    history = [
        quote(call_symbol, on=n, open_interest=100 + n, theo=n)
        for n in (0, 1, 30, 60, 90, 120)
    ]

    def make_source(shares):
        positions = [position(warrant_expiry=day(300), share_qty=shares)]
        tables = {"option_quotes": history, "warrant_positions": positions}
        return write_inputs(
            tmp_path / f"in{shares}", **dict.fromkeys(INPUT_SCHEMAS, []) | tables
        )

    build_options_mart(spark, make_source(5), target)
    files_before = data_files(target)
    updated_source = make_source(6)
    february_doc = document(1, entry(call_symbol, 900, theo=7), on=30, hour=22)
    backfill_chain(
        spark, write_inputs(tmp_path / "in6", chain_documents=[february_doc]), target
    )
    build_options_mart(spark, updated_source, target)

    def get_rewritten_months(table):
        paths = " ".join(
            str(file)
            for file in data_files(target) ^ files_before
            if table in file.parts
        )
        return set(map(int, re.findall(r"pull_date_month=2025-(\d+)", paths)))

    assert get_rewritten_months("position_monitor") == {1, 2, 3, 4, 5}
    assert (
        get_rewritten_months("position_mtm")
        == get_rewritten_months("flow_pressure")
        == {2, 3}
    )
    assert get_rewritten_months("month_end_facts") == {2}
    assert_matches_reference(spark, target, updated_source, "chain_stream_ingest")


def test_daily_run_restates_only_affected_months_and_matches_full_build(
    spark, tmp_path
):
    near_symbol = symbol(expiry=day(110))
    far_symbol = symbol(30, expiry=day(200))
    history = [
        quote(near_symbol, on=n, open_interest=100 + n, iv=0.3)
        for n in (0, 1, 30, 60, 88)
    ]
    history += [quote(far_symbol, on=n, iv=0.4, theo=n) for n in (30, 31)]
    history += [quote(near_symbol, on=n, ticker="XYZ", iv=0.3) for n in (60, 88)]
    source = tmp_path / "in"
    target = tmp_path / "mart"
    positions = [position(warrant_strike=30.0, warrant_expiry=day(200))]
    write_inputs(source, **dict.fromkeys(INPUT_SCHEMAS, []))
    write_inputs(source, option_quotes=history, warrant_positions=positions)
    build_options_mart(spark, source, target)

    def run_and_get_restated_months(**tables):
        files_before = data_files(target)
        build_options_mart(spark, write_inputs(source, **tables), target)
        assert_matches_reference(spark, target, source, "chain_stream_ingest")
        paths = " ".join(map(str, data_files(target) ^ files_before))
        return set(map(int, re.findall(r"pull_date\w*=2025-(\d+)", paths)))

    new_doc = document(
        1, entry(near_symbol, 900), entry(far_symbol, 700, theo=35), on=91
    )
    assert run_and_get_restated_months(chain_documents=[new_doc]) == {4}
    assert run_and_get_restated_months() == set()
    new_position = position("p2", ticker="XYZ", warrant_expiry=day(110))
    assert run_and_get_restated_months(warrant_positions=[new_position]) == {3, 4}
    late_doc = document(2, entry(far_symbol, 0), on=31, hour=22)
    backfill_chain(spark, write_inputs(source, chain_documents=[late_doc]), target)
    assert run_and_get_restated_months() == {2, 3, 4}


@pytest.fixture(scope="module")
def wide_mart(spark, tmp_path_factory):
    """Build a three-month mart with positions in 12 tickers. T00's second pull has a null spot."""
    base_dir = tmp_path_factory.mktemp("wide")
    tickers = [f"T{n:02d}" for n in range(12)]
    option_symbol = symbol(expiry=day(200))
    spots = {("T00", 30): None, ("T01", 30): 0.0}
    history = [
        quote(
            option_symbol,
            n,
            ticker=ticker,
            iv=0.3,
            underlying_close=spots.get((ticker, n), 20.0),
        )
        for ticker in tickers
        for n in (0, 30, 60)
    ]
    positions = [
        position(ticker, ticker=ticker, warrant_expiry=day(200)) for ticker in tickers
    ]
    bars = [vendor_bar(30, 31, 25.0, ticker="T00"), vendor_bar(29, 31, ticker="T01")]
    updated = [{**positions[0], "share_qty": 6}, *positions[1:]]
    write_inputs(
        base_dir / "in",
        **dict.fromkeys(INPUT_SCHEMAS, []),
        later_warrant_positions=updated,
    )
    write_inputs(
        base_dir / "in",
        option_quotes=history,
        warrant_positions=positions,
        vendor_bars=bars,
    )
    revised_doc = document(
        1, entry(option_symbol, 900, iv=0.3), on=60, hour=22, ticker="T05"
    )
    write_inputs(base_dir / "in", later_chain_documents=[revised_doc])
    build_options_mart(spark, base_dir / "in", base_dir / "mart")
    return base_dir


def count_rewritten_buckets(spark, source, target):
    """Rerun the mart build and count the buckets with changed files in each layer."""
    files_before = {spec.name: data_files(target / spec.name) for spec in OPTION_LAYERS}
    assert len({file.parent.name for file in files_before["dashboard"]}) > 2
    build_options_mart(spark, source, target)
    changed = {
        name: files ^ data_files(target / name) for name, files in files_before.items()
    }
    return {
        name: len({file.parent.name for file in files})
        for name, files in changed.items()
        if files
    }


def test_position_update_rewrites_only_affected_bucket(spark, wide_mart, tmp_path):
    target = shutil.copytree(wide_mart / "mart", tmp_path / "mart")
    source = Inputs(
        spark, wide_mart / "in", warrant_positions="later_warrant_positions"
    )
    position_tables = [
        "position_monitor",
        "position_mtm",
        "position_lifecycle",
        "dashboard",
    ]
    assert count_rewritten_buckets(spark, source, target) == dict.fromkeys(
        position_tables, 1
    )
    updated_df = read_table(spark, target, catalog.DASHBOARD).filter("ticker = 'T00'")
    assert values(updated_df, "share_position_value") == [120, 120]


def test_single_ticker_batch_rewrites_only_affected_bucket(spark, wide_mart, tmp_path):
    target = shutil.copytree(wide_mart / "mart", tmp_path / "mart")
    source = Inputs(spark, wide_mart / "in", chain_documents="later_chain_documents")
    chain_files = data_files(target / "chain")
    populated_tables = [
        spec.name for spec in OPTION_LAYERS if data_files(target / spec.name)
    ]
    assert count_rewritten_buckets(spark, source, target) == dict.fromkeys(
        populated_tables, 1
    )
    assert len(data_files(target / "chain") ^ chain_files) == 1
    assert values(read_table(spark, target, catalog.FLOW_PRESSURE), "oi_delta_1d")[
        -2:
    ] == [0, 800]


def test_briefing_reads_only_latest_partitions(spark, wide_mart, tmp_path):
    target = shutil.copytree(wide_mart / "mart", tmp_path / "mart")
    corrupt_files(
        [file for file in data_files(target) if re.search("=2025-0[12]", str(file))]
    )
    assert values(read_briefing(spark, target, day(60)), "pull_date") == [day(60)] * 12
    assert (
        values(read_latest(spark, target, catalog.CONTRACT_FACTS), "spot") == [20] * 12
    )


def test_spot_fallbacks_persist_across_reruns_and_propagate_downstream(
    spark, wide_mart, tmp_path
):
    target = shutil.copytree(wide_mart / "mart", tmp_path / "mart")
    bar_mart = tmp_path / "bars"
    load_bars(spark, wide_mart / "in", bar_mart)
    chain_files = data_files(target / "chain")
    with patch_failing_writes(catalog.CONTRACT_FACTS), pytest.raises(OSError):
        mend_spots(spark, target, bar_mart)
    report_df = mend_spots(spark, target, bar_mart)
    assert collect_tuples(report_df, "ticker status old_facts new_facts spot") == [
        ("T00", "mended", 0, 1, 25),
        ("T01", "unavailable", 1, 1, 0),
    ]
    fallbacks = collect_tuples(
        read_table(spark, target, catalog.SPOT_FALLBACKS), "pull_date ticker provider"
    )
    assert (
        fallbacks == [(day(30), "T00", "feed")]
        and data_files(target / "chain") == chain_files
    )
    fact_files = data_files(target / "contract_facts")
    assert (
        main(["mend-spots", "--target", str(target), "--bar-mart", str(bar_mart)]) == 0
    )
    assert data_files(target / "contract_facts") == fact_files

    dashboard_df = build_options_mart(spark, wide_mart / "in", target)
    assert values(dashboard_df.filter("ticker = 'T00'"), "spot_delta_1d") == [
        None,
        -5,
        5,
    ]
    assert_equals_full_build(spark, target, wide_mart / "in", tmp_path / "full")


def test_bar_mart_command_applies_regime_settings(spark, tmp_path):
    rising_bars = [vendor_bar(n, n + 1, bar_high=110.0 + n) for n in range(6)]
    source = write_inputs(tmp_path / "in", **dict.fromkeys(INPUT_SCHEMAS, []))
    write_inputs(tmp_path / "in", vendor_bars=rising_bars)
    settings = "--atr-period 2 --adx-period 3 --adx-threshold 90 --range-low 30 --range-high 80"
    assert (
        main(
            [
                "bar-mart",
                "--source",
                source,
                "--target",
                str(tmp_path),
                *settings.split(),
            ]
        )
        == 0
    )
    assert collect_tuples(
        read_table(spark, tmp_path, catalog.BAR_REGIME), "atr14 adx14 regime"
    ) == [
        (20.5, 0, "LOW_VOL_RANGE"),
        (21.5, 50, "LOW_VOL_RANGE"),
        (22.5, 66.67, "RANGING"),
        (23.5, 100, "TRENDING"),
        (24.5, 100, "STRONG_TREND"),
    ]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("upcoming_events", "event_no", [1, 2, 3]),
        ("check_freshness", "status", ["pass"] * 7),
    ],
)
def test_query_uses_as_of_time(spark, awkward, tmp_path, name, column, expected):
    options = [
        "--source",
        awkward,
        "--as-of",
        str(day(-10)),
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["query", name, *options]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/out"), column) == expected


def test_empty_inputs_build_empty_marts_that_pass_checks_but_fail_briefing(
    spark, tmp_path, capsys
):
    source = write_inputs(tmp_path / "in", **{name: [] for name in INPUT_SCHEMAS})
    target = tmp_path / "mart"
    assert build_options_mart(spark, source, target).isEmpty()
    assert build_bar_mart(spark, source, target).isEmpty()
    assert (
        values(read_table(spark, target, catalog.OPTIONS_TESTS), "status")
        == ["pass"] * 13
    )
    assert (
        values(read_table(spark, target, catalog.BAR_TESTS), "status") == ["pass"] * 14
    )
    assert main(["briefing", "--target", str(target)]) == 1
    assert "no dashboard" in capsys.readouterr().err
    assert main(["steps", "--target", str(target)]) == 0
    assert "options_mart_tests" in capsys.readouterr().out


def test_cli_lists_queries_and_writes_query_output(spark, awkward, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert "oi_totals" in capsys.readouterr().out
    assert (
        main(["query", "oi_totals", "--source", awkward, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
