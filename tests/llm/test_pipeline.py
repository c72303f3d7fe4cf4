"""The credential and the insults in this file are made up for the tests."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strikemart.llm import recipe
from strikemart.llm.frames import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    prose,
    still_mine,
    with_conflicting_columns,
)

TOXIC = set(range(0, 120, 6))


def write_corpus(corpus_dir, rows: list[tuple]) -> str:
    labelled_ids = range(100) if rows else []
    label_columns = [
        pa.array(values, pa.int64())
        for values in (labelled_ids, [int(n in TOXIC) for n in labelled_ids])
    ]
    pq.write_table(document_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, prose(n, 80) + " grubnik you zorp" * (n in TOXIC)) for n in range(120)]
    rows += [
        (200, prose(1, 80).upper()),
        rows[2],
        (None, prose("no id", 80), None, None),
    ]
    rows += [
        (201, "the password=k3Jx9-qT7vLm2 leaked", "src15", "de"),
        (202, prose(202, 50_000)),
    ]
    rows += [(300 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    corpus_dir = write_corpus(tmp_path, rows)
    passthrough_columns = ("score", "secrets", "domain", "epoch", "draw", "token_ids")
    docs_df = with_conflicting_columns(
        recipe.read_table(spark, corpus_dir, "documents"), *passthrough_columns
    )

    outputs, input_columns = [], docs_df.columns
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(run_stage(spark, docs_df, corpus_dir))
        outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = outputs

    def count_ids(result: list) -> Counter:
        return Counter(row[0] for row in result)

    assert count_ids(rows) - count_ids(non_toxic) == Counter(TOXIC)
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter([2, 200, 301, 302])
    assert count_ids(redacted) == count_ids(deduplicated)
    changed = [
        (row.doc_id, row.text, row.n_chars) for row in set(redacted) - set(deduplicated)
    ]
    assert changed == [(201, "the password=[SECRET] leaked", 28)]
    assert set(mixed) < set(redacted) and count_ids(mixed)[201] == recipe.MAX_EPOCHS
    assert all(still_mine(row, *passthrough_columns) for row in mixed)
    assert count_ids(encoded) == count_ids(mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
