"""Tests for input readers, stored tables and scratch space."""

import csv
from unittest import mock

import pytest

from strikemart import schemas
from strikemart.operators.merge import incremental_merge, insert_missing
from strikemart.plans.quote_import import import_quotes
from strikemart.sources import catalog
from strikemart.sources.files import Location
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_root,
)
from strikemart.sources.tables import Partitioning, Table, TableSpec
from tests.builders import (
    timestamp_at,
    data_files,
    day,
    document,
    entry,
    make_df,
    quote,
    collect_tuples,
    values,
)
from tests.compare import assert_same_rows

PRICES_SCHEMA = schemas.parse_schema("day date, ticker string, price int")
KEY_COLUMNS = ["day", "ticker"]
DAILY_SPEC = TableSpec("prices", PRICES_SCHEMA, KEY_COLUMNS, Partitioning("day"))
MONTHLY_SPEC = TableSpec(
    "prices", PRICES_SCHEMA, KEY_COLUMNS, Partitioning("day", monthly=True)
)
UNPARTITIONED_SPEC = TableSpec("prices", PRICES_SCHEMA, KEY_COLUMNS)


def make_prices_df(spark, *rows):
    return make_df(
        spark,
        PRICES_SCHEMA,
        [{"day": day(n), "ticker": t, "price": p} for n, t, p in rows],
    )


def create_populated_table(spark, root_dir, spec):
    table = Table.open(spark, root_dir, spec)
    table.publish(
        make_prices_df(spark, (0, "a", 1), (0, "b", 2), (40, "a", 3), (80, "a", 4))
    )
    return table


def test_merge_skips_late_rows_by_default_and_insert_keeps_existing_rows(spark):
    target_df = make_prices_df(spark, (2, "a", 1))
    batch_df = make_prices_df(
        spark, (1, "a", 5), (2, "a", 6), (3, "a", 7), (0, "new", 8)
    )
    assert values(
        incremental_merge(target_df, batch_df, KEY_COLUMNS, "day"), "price"
    ) == [6, 7, 8]
    assert values(
        incremental_merge(target_df, batch_df, KEY_COLUMNS, "day", True), "price"
    ) == [5, 6, 7, 8]
    assert values(insert_missing(target_df, batch_df, KEY_COLUMNS), "price") == [
        1,
        5,
        7,
        8,
    ]


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table.open(spark, tmp_path, DAILY_SPEC).read()
    assert df.schema == PRICES_SCHEMA and df.isEmpty()


@pytest.mark.parametrize("spec", [DAILY_SPEC, MONTHLY_SPEC, UNPARTITIONED_SPEC])
def test_replace_keeps_other_rows_and_can_empty_a_partition(spark, tmp_path, spec):
    table = create_populated_table(spark, tmp_path, spec)
    untouched_files = {
        file for file in data_files(tmp_path) if "2025-03" in file.parent.name
    }
    table.replace(
        make_prices_df(spark, (0, "a", 9)),
        make_prices_df(spark, (0, "a", 0), (40, "a", 0)).select(KEY_COLUMNS),
    )
    assert values(table.read(), "price") == [2, 4, 9]
    assert values(spark.read.parquet(str(tmp_path / "prices")), "price") == [2, 4, 9]
    assert untouched_files <= data_files(tmp_path)
    assert not data_files(tmp_path / "_staging")


def test_interrupted_rewrite_recovers_without_data_loss(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, DAILY_SPEC)
    batch_df = make_prices_df(spark, (0, "a", 9))

    def move_partition_then_fail(source, target, original_move=Location.move_to):
        original_move(source, target)
        assert not (tmp_path / "prices" / f"day={day(0)}").exists()
        raise OSError("stopped")

    with mock.patch.object(Location, "move_to", move_partition_then_fail):
        with pytest.raises(OSError):
            table.replace(batch_df, batch_df.select(KEY_COLUMNS))
    assert values(Table.open(spark, tmp_path, DAILY_SPEC).read(), "price") == [
        2,
        3,
        4,
        9,
    ]


def test_interrupted_first_write_is_rolled_back(spark, tmp_path):
    table = Table.open(spark, tmp_path, DAILY_SPEC)
    original_write = Table._write
    batch_df = make_prices_df(spark, (0, "a", 1), (1, "a", 2))

    def write_one_partition_then_fail(self, df, path):
        original_write(self, df.filter("price = 2"), path)
        raise OSError("stopped")

    with mock.patch.object(
        Table, "_write", write_one_partition_then_fail
    ), pytest.raises(OSError):
        table.replace(batch_df, batch_df.select(KEY_COLUMNS))
    assert Table.open(spark, tmp_path, DAILY_SPEC).read().isEmpty()


@pytest.mark.parametrize("spec", [DAILY_SPEC, MONTHLY_SPEC])
def test_publish_since_overwrites_all_partitions_from_that_date(spark, tmp_path, spec):
    table = create_populated_table(spark, tmp_path, spec)
    table.publish(make_prices_df(spark, (80, "a", 9)), since=day(40))
    assert values(table.read(), "price") == [1, 2, 9]


def test_write_does_not_commit_orphaned_task_output(spark, tmp_path):
    table = Table.open(spark, tmp_path, DAILY_SPEC)
    df = make_prices_df(spark, (0, "a", 1))
    df.write.partitionBy("day").parquet(
        f"{tmp_path}/prices/_temporary/0/task_1_0000_m_000000"
    )
    table.insert_missing(df)
    assert values(table.read(), "price") == [1]


@pytest.mark.parametrize("spec", [MONTHLY_SPEC, UNPARTITIONED_SPEC])
def test_failed_rebuild_preserves_published_rows(spark, tmp_path, spec):
    table = create_populated_table(spark, tmp_path, spec)
    failing_df = spark.range(1).selectExpr(
        "current_date() AS day", "raise_error('broken') AS price"
    )
    with pytest.raises(Exception, match="broken"):
        table.publish(failing_df)
    assert values(table.read(), "price") == [1, 2, 3, 4]


def test_initialize_completes_partial_seed_and_runs_only_once(spark, tmp_path):
    table = Table.open(spark, tmp_path, DAILY_SPEC)
    table.append(make_prices_df(spark, (0, "a", 1)))
    table.initialize(
        lambda: table.insert_missing(make_prices_df(spark, (0, "a", 1), (1, "a", 2)))
    )
    table.initialize(lambda: pytest.fail("seeded twice"))
    assert values(table.read(), "price") == [1, 2]


def test_open_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table.open(spark, tmp_path, UNPARTITIONED_SPEC)


def test_import_fills_missing_columns_but_preserves_explicit_nulls(spark, tmp_path):
    row = {
        "extra": 1,
        "open_interest": "7",
        "tick": None,
        "ticker": "A",
        "pull_date": "2025-01-06",
    }
    source_schema = (
        "extra int, open_interest string, tick string, ticker string, pull_date string"
    )
    import_quotes([make_df(spark, schemas.QUOTES, [quote(tick="down")])], tmp_path)
    defaults = {"provider": "old", "tick": "up"}
    stored_df = import_quotes(
        [make_df(spark, source_schema, [row])], tmp_path, defaults
    )
    assert stored_df.schema == schemas.QUOTES
    assert collect_tuples(stored_df, "open_interest pull_date provider tick") == [
        (7, day(0), "old", None),
        (100, day(0), "feed", "down"),
    ]


def test_import_rejects_null_provider_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="provider must not be null"):
        import_quotes(
            [make_df(spark, schemas.QUOTES, [quote(), quote(provider=None)])], tmp_path
        )
    assert Table(spark, tmp_path, catalog.QUOTES).is_empty()


@pytest.mark.parametrize("name", ["market_holidays", "macro_events"])
def test_reference_table_round_trips_through_csv(spark, awkward, tmp_path, name):
    original_df = Inputs(spark, awkward).read(name)
    with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([original_df.columns, *original_df.collect()])
    assert_same_rows(Inputs(spark, tmp_path).read(name), original_df.replace("", None))


@pytest.mark.parametrize(
    "text",
    [
        "holiday_date,holiday_name,exchange_code,early_close\n2025-01-01,a,b,true\n",
        "holiday_date,exchange_code,holiday_name,early_close\nsoon,a,b,true\n",
    ],
)
def test_rejects_reference_csv_with_invalid_header_or_value(spark, tmp_path, text):
    (tmp_path / "market_holidays.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Inputs(spark, tmp_path).holidays.collect()


def test_landing_directory_may_be_empty_but_rejects_unpartitioned_files(
    spark, tmp_path
):
    (tmp_path / "chain_documents").mkdir()
    assert Inputs(spark, tmp_path).documents.isEmpty()
    (tmp_path / "chain_documents" / "stray.json").write_text("{}")
    with pytest.raises(Exception, match="stray.json is not below a folder"):
        Inputs(spark, tmp_path).documents.collect()


@pytest.mark.parametrize(
    ("ticker", "escaped"), [("007", "007"), ("BRK/B +W", "BRK%2FB +W")]
)
def test_reads_documents_from_partitioned_json_files(spark, tmp_path, ticker, escaped):
    payload = document(7, entry())["payload"].replace(", ", ",\n")
    partition_dir = (
        tmp_path / f"chain_documents/provider=feed/pull_date={day(0)}/ticker={escaped}"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / f"7_{int(timestamp_at(0).timestamp())}000000.json").write_text(
        payload
    )
    (partition_dir / "unnamed.json").write_text(payload)

    documents_df = Inputs(spark, tmp_path).documents
    assert documents_df.dtypes == make_df(spark, schemas.DOCUMENTS, []).dtypes
    provenance = collect_tuples(documents_df, "provider pull_date ticker payload")
    assert provenance == [("feed", day(0), ticker, payload)] * 2
    assert collect_tuples(
        documents_df.filter("pull_ts_utc <> landed_at"), "doc_id pull_ts_utc"
    ) == [(7, timestamp_at(0))]


def test_materialize_writes_under_shared_root(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_root(spark).path.removeprefix("file:").lstrip("/") in file


def test_scratch_scope_deletes_its_directories_except_retained_result(spark):
    def create_scratch_dir():
        return Location(spark, scratch_folder(spark, "test"))

    unscoped_dir = create_scratch_dir()
    with scratch_scope():
        with scratch_scope(keep_last=True):
            intermediate_dir = create_scratch_dir()
            result_dir = create_scratch_dir()
        assert result_dir.exists() and not intermediate_dir.exists()
    assert unscoped_dir.exists() and not result_dir.exists()


def test_shared_root_does_not_fall_back_to_local_directory_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
