"""Tests that writes touch only affected data and never lose or duplicate rows if interrupted."""

import shutil
from datetime import timedelta
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest

from strikemart.plans.upkeep import compact_tables
from strikemart.session import default_setting
from strikemart.sources import tables
from strikemart.sources.commits import MarkerCommitter
from strikemart.sources.files import Location
from strikemart.sources.tables import BUCKETS_SETTING, Partitioning, Table, TableSpec
from tests.builders import data_files, day, corrupt_files, collect_tuples, values
from tests.test_sources import (
    KEY_COLUMNS,
    PRICES_SCHEMA,
    UNPARTITIONED_SPEC,
    create_populated_table,
    make_prices_df,
)

BUCKETED = TableSpec(
    "prices", PRICES_SCHEMA, KEY_COLUMNS, Partitioning("day", monthly=True, buckets=4)
)
ATOMIC = TableSpec(
    "prices", PRICES_SCHEMA, KEY_COLUMNS, Partitioning("day"), atomic=True
)
TICKERS = "abcdefghijklmnop"


def count_stored_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_single_ticker_upsert_rewrites_only_its_bucket_in_one_write(spark, tmp_path):
    table = Table.open(spark, tmp_path, BUCKETED)
    table.publish(
        make_prices_df(
            spark, *[(offset, ticker, 1) for offset in (0, 40) for ticker in TICKERS]
        )
    )
    files_before = data_files(tmp_path)
    batch = make_prices_df(spark, (0, "a", 9))
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        table.upsert(batch)

    (old_file,), (new_file,) = (
        files_before - data_files(tmp_path),
        data_files(tmp_path) - files_before,
    )
    assert (
        len(files_before) == 8
        and old_file.parent == new_file.parent
        and write_spy.call_count == 1
    )
    assert values(spark.read.parquet(str(tmp_path / "prices")), "price") == [1] * 31 + [
        9
    ]
    assert [file.name for file in (tmp_path / "_replaced").rglob("*.parquet")] == [
        old_file.name
    ]
    assert len(table.read_matching(batch.select(KEY_COLUMNS)).inputFiles()) == 1


def test_table_retains_initial_bucket_count(spark, tmp_path):
    with default_setting(spark, BUCKETS_SETTING + "prices", "3"):
        Table.open(spark, tmp_path, BUCKETED)
    Table.open(spark, tmp_path, BUCKETED).publish(
        make_prices_df(spark, *[(0, ticker, 1) for ticker in TICKERS])
    )
    assert len(data_files(tmp_path)) == 3
    assert Table(spark, tmp_path, BUCKETED).read_days([day(0)]).count() == len(TICKERS)


@pytest.mark.parametrize(
    "spec", [BUCKETED, UNPARTITIONED_SPEC], ids=["bucketed", "whole"]
)
def test_next_writer_completes_swap_interrupted_at_any_move(spark, tmp_path, spec):
    create_populated_table(spark, tmp_path / "start", spec)
    batch = make_prices_df(spark, (0, "a", 9), (120, "a", 8))
    original_move = Location.move_to
    scope = batch.union(make_prices_df(spark, (40, "a", 0))).select(KEY_COLUMNS)
    for allowed_moves in count():
        folder, move_counter = (
            shutil.copytree(tmp_path / "start", tmp_path / str(allowed_moves)),
            count(),
        )

        def move_or_interrupt(source, target):
            if next(move_counter) == allowed_moves:
                raise KeyboardInterrupt
            original_move(source, target)

        try:
            with mock.patch.object(Location, "move_to", move_or_interrupt):
                Table.open(spark, folder, spec).replace(batch, scope)
            break
        except KeyboardInterrupt:
            assert values(Table.open(spark, folder, spec).read(), "price") == [
                2,
                4,
                8,
                9,
            ]
    assert allowed_moves >= 2


def test_move_to_completes_partial_move(spark, tmp_path):
    for name in ("from/copied", "from/waiting", "to/copied", "to/moved"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("")
    Location(spark, tmp_path / "from").move_to(Location(spark, tmp_path / "to"))
    assert Location(spark, tmp_path / "to").data_names() == [
        "copied",
        "moved",
        "waiting",
    ]


def test_rewrite_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, BUCKETED)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.rewrite([day(0)], lambda _: make_prices_df(spark, (40, "a", 9)))
    assert values(table.read(), "price") == [1, 2, 3, 4]


@pytest.mark.parametrize("spec", [BUCKETED, ATOMIC], ids=["bucketed", "atomic"])
def test_row_count_does_not_read_unchanged_partitions(spark, tmp_path, spec):
    table = create_populated_table(spark, tmp_path, spec)
    assert table.row_count() == 4
    corrupt_files([file for file in data_files(tmp_path) if "=2025-03" in str(file)])
    table.upsert(make_prices_df(spark, (0, "a", 9), (0, "c", 9)))
    table.replace(
        make_prices_df(spark), make_prices_df(spark, (40, "a", 0)).select(KEY_COLUMNS)
    )
    assert table.row_count() == 4


def test_atomic_upsert_is_all_or_nothing_and_isolated_from_in_flight_reads(
    spark, tmp_path
):
    table = create_populated_table(spark, tmp_path, ATOMIC)
    batch = make_prices_df(spark, (0, "a", 9), (120, "z", 8))
    with mock.patch.object(MarkerCommitter, "_mark", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            table.upsert(batch)
    files_before = data_files(tmp_path)
    snapshot = Table(spark, tmp_path, ATOMIC).read()
    assert count_stored_rows(files_before) == 6 and values(snapshot, "price") == [
        1,
        2,
        3,
        4,
    ]

    Table.open(spark, tmp_path, ATOMIC).upsert(batch)
    assert values(snapshot, "price") == [1, 2, 3, 4]
    assert values(table.read(), "price") == [2, 3, 4, 8, 9]
    assert (
        files_before < data_files(tmp_path)
        and count_stored_rows(data_files(tmp_path) - files_before) == 2
    )


def test_upsert_newer_writes_only_newer_rows_and_is_idempotent(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, ATOMIC)
    files_before = data_files(tmp_path)
    batch = make_prices_df(spark, (0, "a", 7), (0, "b", 1), (0, "c", None))
    for _ in range(2):
        table.upsert_newer(batch, ["price"])
        assert count_stored_rows(data_files(tmp_path) - files_before) == 2
    assert collect_tuples(table.read_days([day(0)]), "ticker price") == [
        ("a", 7),
        ("b", 2),
        ("c", None),
    ]


def test_compaction_preserves_rows_and_retires_files_only_after_grace_period(
    spark, tmp_path
):
    table = create_populated_table(spark, tmp_path, ATOMIC)
    table.upsert(make_prices_df(spark, (0, "a", 9)))
    snapshot = table.read()
    compact_tables(spark, {tmp_path: [ATOMIC], tmp_path / "absent": [ATOMIC]})
    assert len(table.read().inputFiles()) == 3
    assert values(snapshot, "price") == values(table.read(), "price") == [2, 3, 4, 9]

    compact_tables(spark, {tmp_path: [ATOMIC]}, grace=timedelta(0))
    assert (
        count_stored_rows(data_files(tmp_path)) == 4
        and len(list(tmp_path.glob("prices/*"))) == 2
    )
    table.upsert(make_prices_df(spark, (0, "b", 7)))
    assert values(table.read(), "price") == [3, 4, 7, 9]


def test_partition_never_exceeds_max_deltas(spark, tmp_path):
    table = create_populated_table(spark, tmp_path, ATOMIC)
    with mock.patch.object(tables, "MAX_DELTAS", 2):
        for price in (7, 8, 9):
            table.upsert(make_prices_df(spark, (0, "a", price)))
            assert len(table.read_days([day(0)]).inputFiles()) <= 2
    assert values(table.read(), "price") == [2, 3, 4, 9]
