import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, count, count_distinct, lit, xxhash64

from strikemart.llm.mixing import (
    MixtureLevel,
    allocate,
    allocate_leaf_quotas,
    mix_documents,
)
from tests.llm.corpus import documents, prose, still_mine, with_conflicting_columns

TREE = [
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang", {("web", "de"): 2}),
    MixtureLevel("source"),
]
AMPLE_SUPPLY = {
    ("web", "en", "a"): 9000,
    ("web", "en", "b"): 9000,
    ("web", "de", "a"): 9000,
    ("books", "en", "c"): 9000,
    ("books", "de", "c"): 9000,
}


@pytest.mark.parametrize(
    ("room", "expected"),
    [
        ([9000, 9000, 9000, 9000, 9000], [150, 150, 600, 150, 150]),
        ([50, 9000, 9000, 9000, 9000], [50, 250, 600, 150, 150]),
        ([50, 100, 9000, 9000, 9000], [50, 100, 750, 150, 150]),
        ([50, 100, 250, 9000, 9000], [50, 100, 250, 400, 400]),
        ([50, 100, 250, 10, 20], [50, 100, 250, 10, 20]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_parent_level(room, expected):
    quotas = allocate(1200, dict(zip(AMPLE_SUPPLY, room)), TREE)
    assert [quotas[leaf] for leaf in AMPLE_SUPPLY] == expected


def test_integer_quotas_sum_to_budget_and_skip_zero_weight_nodes():
    assert all(
        sum(allocate(budget, AMPLE_SUPPLY, TREE).values()) == budget
        for budget in range(50)
    )
    levels = [*TREE[:2], MixtureLevel("source", {"a": 0, "b": 0})]
    assert allocate(100, AMPLE_SUPPLY, levels) == {
        ("books", "de", "c"): 50,
        ("books", "en", "c"): 50,
    }


def test_spark_leaf_quotas_match_driver_allocation(spark):
    rng = random.Random(3)
    sources = [None, "none", "heavy", *map(str, range(30))]
    capacities = {
        (lang, source): rng.randrange(1, 400)
        for lang in ("en", "de", None)
        for source in sources
    }
    levels = [
        MixtureLevel("lang", {"en": 3}),
        MixtureLevel("source", {"none": 0, "heavy": 2.5, ("de", None): 7}),
    ]
    leaves_df = spark.createDataFrame(
        list(capacities.items()), "leaf array<string>, room long"
    )
    quotas = {
        tuple(row.leaf): row.quota
        for row in allocate_leaf_quotas(leaves_df, 12_345, levels).collect()
    }
    assert quotas == pytest.approx(allocate(12_345, capacities, levels), abs=1)
    assert sum(quotas.values()) == 12_345


def test_mixing_supports_high_cardinality_levels(spark):
    docs_df = spark.range(240_000).selectExpr("id AS doc_id", "id div 2 AS host")
    sampled_df = mix_documents(
        docs_df, [MixtureLevel("host")], share=0.5, tokens=lit(3)
    )
    assert tuple(sampled_df.agg(count("*"), count_distinct("host")).first()) == (
        120_000,
        120_000,
    )


def test_each_leaf_samples_shortest_prefix_of_epochs_that_meets_quota(spark):
    rng = random.Random(7)
    leaves = [("big", "en")] * 60 + [
        ("big", "de"),
        ("small", "de"),
        (None, None),
        (None, None),
    ]
    rows = [(n, prose(n, rng.randrange(9)), *rng.choice(leaves)) for n in range(3000)]
    docs_df = documents(spark, rows)
    levels = [MixtureLevel("lang", {"en": 4}), MixtureLevel("source")]
    sampled_rows = mix_documents(
        docs_df, levels, budget=6000, max_epochs=3, seed=5
    ).collect()

    sort_keys = array(*[xxhash64(lit(5), lit(epoch), "doc_id") for epoch in range(3)])
    candidates_by_leaf = defaultdict(list)
    capacities = Counter()
    for row in docs_df.withColumn("keys", sort_keys).collect():
        for epoch, key in enumerate(row["keys"]):
            candidates_by_leaf[row.lang, row.source].append(
                (epoch, key, row.doc_id, len(row.text.split()))
            )
            capacities[row.lang, row.source] += len(row.text.split())
    expected = []
    for leaf, quota in allocate(6000, capacities, levels).items():
        for *sample_key, token_count in sorted(candidates_by_leaf[leaf]):
            if quota > 0:
                expected.append(tuple(sample_key))
            quota -= token_count
    assert sorted((row.epoch, row.draw, row.doc_id) for row in sampled_rows) == sorted(
        expected
    )
    assert {row.epoch for row in sampled_rows if row.lang == "de"} == {0, 1, 2}
    assert 6000 <= sum(len(row.text.split()) for row in sampled_rows) < 6000 + 4 * 8


def test_edge_case_rows_are_sampled_intact_without_shuffling_text(spark):
    rows = [(1, "a b", "twice"), (1, "a b", "twice"), (None, prose(0, 100_000), "long")]
    rows += [(2, None, "blank"), (3, "", "blank")]
    passthrough_columns = ("leaf", "tokens", "rest", "cut", "whole_epochs")
    docs_df = with_conflicting_columns(
        documents(spark, rows), "epoch", "draw", *passthrough_columns
    )
    sampled_df = mix_documents(docs_df, [MixtureLevel("source")], budget=2)
    result = sampled_df.collect()
    assert Counter((row.doc_id, row.epoch) for row in result) == {
        (1, 0): 2,
        (None, 0): 1,
    }
    assert all(still_mine(row, *passthrough_columns) for row in result)
    assert (
        "hashpartitioning"
        not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(documents(spark, []), [MixtureLevel("lang")], budget=10).collect()
        == []
    )
