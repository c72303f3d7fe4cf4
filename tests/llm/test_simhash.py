import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from strikemart.llm.components import connected_components
from strikemart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    cluster_near_duplicates,
)
from strikemart.session import default_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
    split_words,
)
from tests.plans import query_shuffle_row_counts

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def pairs_within_hamming_distance(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def test_clusters_match_all_pairs_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "TWO  words", "a b a b", prose(0, 30_000)]
    for seed in range(6):
        words = prose(seed, 250).split()
        for edit in range(12):
            words[edit * 20] = f"edit{edit}"
            texts.append(" ".join(words))
    random.Random(1).shuffle(texts)
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    roots = reference_connected_components(
        pairs_within_hamming_distance(fingerprints, 2)
    )
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 2
        for node, root in roots.items()
    )

    result = cluster_near_duplicates(documents(spark, enumerate(texts))).collect()
    assert sorted(
        (doc_id, fingerprint & UINT64_MASK, root)
        for doc_id, fingerprint, root in result
    ) == [
        (doc_id, fingerprint, roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize("distance", range(5))
def test_hamming_edges_are_within_distance_and_preserve_components(spark, distance):
    rng = random.Random(distance)
    bit_masks = [1 << bit for bit in range(5 + 6 * distance)] + [-(1 << 63)]
    fingerprints = {
        sum(rng.sample(bit_masks, rng.randint(1, distance + 2))) for _ in range(60)
    }
    df = spark.createDataFrame(
        pa.table({"fingerprint": [*fingerprints, *fingerprints]})
    )
    edges = [tuple(row) for row in find_hamming_edges(df, distance).collect()]
    reference_edges = pairs_within_hamming_distance(
        {value: value for value in sorted(fingerprints)}, distance
    )
    assert len(set(edges)) == len(edges) and set(edges) <= set(reference_edges)
    assert reference_connected_components(edges) == reference_connected_components(
        reference_edges
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(400, 900)), (5000, 5000)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    edges_df = spark.createDataFrame(pa.table(list(map(list, zip(*edges))), ["a", "b"]))
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected
    )


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (prose(n, 40) for n in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (7, None),
        (8, " "),
    ]
    rows += [(None, text_c), (None, text_c)]
    passthrough_cols = ("fingerprint", "root", "first")
    df = with_conflicting_columns(documents(spark, rows), *passthrough_cols)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    result = deduped_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [(5, text_a), (5, text_b), (7, None), (None, text_c)]
    )
    assert all(still_mine(row, *passthrough_cols) for row in result)
    cluster_sizes = Counter(
        row.component_id for row in cluster_near_duplicates(df).collect()
    )
    assert cluster_sizes == {5: 5, 7: 2, None: 2}


def test_dedup_shuffles_texts_once(spark, capsys):
    df = documents(spark, [(n, "same") for n in range(9)])
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        drop_near_duplicates(df).explain()
    # Expect one shuffle for the texts and one for the keys of the rows to drop.
    row_key_exchange = r"Exchange hashpartitioning\((cast\()?_[0-9a-f]{32}"
    assert len(re.findall(row_key_exchange, capsys.readouterr().out)) == 2


def test_dedup_shuffles_only_dropped_or_repeated_rows(spark):
    rows = [(n, prose(n % 200, 40)) for n in range(205)]
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = drop_near_duplicates(documents(spark, [*rows, rows[77]]))
        assert max(query_shuffle_row_counts(deduped_df)) == 5 + 2
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(200))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
