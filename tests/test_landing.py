"""Test that loads are incremental: work scales with the batch, not the landed or stored history."""

import os
import re

import pyarrow.parquet as pq

from strikemart.plans.chain_load import (
    backfill_chain,
    load_chain,
    find_pending_documents,
)
from strikemart.sources import catalog
from strikemart.sources.chain_table import ChainTable
from strikemart.sources.inputs import Inputs
from strikemart.sources.landing import OPEN_DAYS
from strikemart.sources.tables import Table
from strikemart.streaming.documents import ChainStream
from tests.builders import (
    timestamp_at,
    data_files,
    day,
    document,
    entry,
    quote,
    corrupt_files,
    symbol,
    collect_tuples,
    values,
    write_inputs,
)


def write_landing_file(
    source, pull_day, arrival_day, ticker="ABC", name="answer.json", open_interest=100
):
    file = (
        source
        / f"chain_documents/provider=feed/pull_date={day(pull_day)}/ticker={ticker}/{name}"
    )
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(document(0, entry(open_interest=open_interest))["payload"])
    os.utime(file, (timestamp_at(arrival_day).timestamp(),) * 2)
    return file


def test_lists_only_open_and_modified_date_partitions(spark, tmp_path):
    inputs = Inputs(spark, tmp_path)
    open_days = [day(n) for n in range(3, 3 + OPEN_DAYS)]
    for offset in range(3 + OPEN_DAYS):
        write_landing_file(tmp_path, offset, offset)
    temp_file = write_landing_file(tmp_path, 1, 20, "NEW", ".draft")
    _, listing_state = inputs.new_documents({})

    temp_file.rename(temp_file.with_name("answer.json"))
    write_landing_file(tmp_path, 0, 20, "NEW")
    listed_df, listing_state = inputs.new_documents(listing_state)
    assert sorted(set(values(listed_df, "pull_date"))) == [day(0), day(1), *open_days]
    assert values(inputs.new_documents(listing_state)[0], "pull_date") == open_days


def test_daily_load_skips_loaded_files_and_ingests_late_arrivals(
    spark, tmp_path, capsys
):
    source = tmp_path / "in"
    target = tmp_path / "mart"
    loaded_files = [write_landing_file(source, offset, offset) for offset in range(8)]
    load_chain(spark, source, target)
    write_landing_file(source, 0, 20, "NEW")
    write_landing_file(source, 7, 21, name="again.json", open_interest=555)

    loaded_table = Table(spark, target, catalog.LOADED_DOCUMENTS)
    pending_df = find_pending_documents(
        Inputs(spark, source).read("chain_documents"), loaded_table
    )
    pending_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[[^]]*pull_date", capsys.readouterr().out)
    for file in loaded_files:
        file.unlink()
    assert len(values(pending_df, "payload")) == 2

    chain_df = load_chain(spark, source, target).filter(
        "ticker = 'NEW' OR open_interest = 555"
    )
    assert collect_tuples(chain_df, "pull_date ticker") == [
        (day(0), "NEW"),
        (day(7), "ABC"),
    ]


def test_skips_stale_document_without_reading_stored_quotes(spark, tmp_path):
    history = [quote(on=offset) for offset in (0, 100, 365)]
    source = write_inputs(tmp_path / "in", option_quotes=history, chain_documents=[])
    load_chain(spark, source, tmp_path)
    corrupt_files(chain_files := data_files(tmp_path / "chain"))

    write_inputs(tmp_path / "in", chain_documents=[document(1, entry(), on=0)])
    load_chain(spark, source, tmp_path)
    assert data_files(tmp_path / "chain") == chain_files


def test_high_water_marks_include_streaming_writes(spark, tmp_path):
    def make_source(offset):
        return write_inputs(
            tmp_path / f"day{offset}",
            chain_documents=[document(offset, entry(), on=offset)],
        )

    load_chain(spark, make_source(1), tmp_path)
    ChainStream(spark, make_source(5), tmp_path).catch_up()
    assert values(backfill_chain(spark, make_source(3), tmp_path), "outcome") == [
        "inserted"
    ]
    high_water_marks_df = ChainTable(spark, tmp_path, catalog.CHAIN).high_water_marks()
    assert collect_tuples(high_water_marks_df, "ticker pull_date") == [("ABC", day(5))]


def test_micro_batch_writes_only_newer_quotes(spark, tmp_path):
    history = [
        quote(symbol(n), ticker=ticker)
        for n in range(1, 50)
        for ticker in ("ABC", "XYZ")
    ]
    newer = document(1, entry(symbol(7), 1), hour=22)
    older = document(2, entry(symbol(8)), hour=9)
    source = write_inputs(
        tmp_path / "in", option_quotes=history, chain_documents=[newer, older]
    )
    chain_df = ChainStream(spark, source, tmp_path).catch_up()

    chain_files = sorted(data_files(tmp_path / "chain"))
    assert [pq.read_metadata(file).num_rows for file in chain_files] == [
        len(history),
        1,
    ]
    assert values(chain_df, "open_interest") == [1] + [100] * (len(history) - 1)
