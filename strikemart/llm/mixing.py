"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down. If a node lacks the capacity for its share, the excess is
redistributed to its siblings first, and only then to the siblings of its ancestors. Each leaf
samples its documents until it meets its quota, using a separate seeded order for each epoch.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from math import floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from strikemart.llm.frames import doc_id, temp_column_name, stage
from strikemart.llm.texts import word_count
from strikemart.operators.skew import BUCKET_COLUMN, with_running_sums

NodePath = tuple[str | None, ...]

# Sampling key prefix lengths, in bits, used to progressively narrow down each leaf's cutoff.
_KEY_BITS = (8, 20, 64)


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the column that identifies its nodes, and their weights among siblings.

    Weights are keyed by node name or by full path tuple; the path takes precedence.
    """

    column: str
    weights: Mapping[str | None | NodePath, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def weight(self, path: NodePath) -> Fraction:
        return Fraction(
            self.weights.get(path, self.weights.get(path[-1], self.default_weight))
        )

    def weight_of(self, path: Column) -> Column:
        """Return `weight` as a column expression, given an array column of node names."""
        weight = lit(float(self.default_weight))
        for key, value in sorted(
            self.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            names = key if isinstance(key, tuple) else (key,)
            actual_names = path if isinstance(key, tuple) else F.slice(path, -1, 1)
            expected_names = array(*[lit(name).cast("string") for name in names])
            weight = when(actual_names == expected_names, float(value)).otherwise(
                weight
            )
        return weight


def allocate(
    budget: int,
    capacities: Mapping[NodePath, int],
    levels: Sequence[MixtureLevel],
    depth: int = 0,
) -> dict[NodePath, int]:
    """Allocate integer token quotas to leaves, using the full `budget` if capacity allows."""
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for leaf, capacity in capacities.items():
        if all(level.weight(leaf[: i + 1]) > 0 for i, level in enumerate(levels)):
            children[leaf[: depth + 1]][leaf] = capacity
    child_capacities = {
        child: sum(leaves.values()) for child, leaves in children.items()
    }
    weights = {child: levels[depth].weight(child) for child in children}

    # Visit children by ascending capacity-to-weight ratio, so later ones share each shortfall.
    quotas = {}
    remaining_weight = sum(weights.values())
    for child in sorted(
        children,
        key=lambda child: (child_capacities[child] / weights[child], repr(child)),
    ):
        share = min(
            child_capacities[child],
            floor(budget * weights[child] / remaining_weight + Fraction(1, 2)),
        )
        quotas |= allocate(share, children[child], levels, depth + 1)
        budget = budget - share
        remaining_weight = remaining_weight - weights[child]
    return quotas


def allocate_leaf_quotas(
    leaves: DataFrame, budget: int, levels: Sequence[MixtureLevel]
) -> DataFrame:
    """Add a `quota` to each `leaf` (an array of names) with capacity (`room`) and positive weight.

    Parent budgets come from `allocate`. Within each parent, running sums identify the leaves that
    are capped at their capacity, and the other leaves split the remaining budget by weight.
    """
    weight, capacity = col("weight"), col("room")
    leaf_cols = {
        "parent": F.slice("leaf", 1, len(levels) - 1),
        "weight": levels[-1].weight_of(col("leaf")),
    }
    weighted_leaves = leaves.withColumns(leaf_cols).filter(weight > 0)
    parent_capacities = {
        tuple(path): n
        for path, n in weighted_leaves.groupBy("parent").sum("room").collect()
    }
    parent_budgets = allocate(budget, parent_capacities, levels[:-1])
    budget_table = pa.table(
        {
            "parent": pa.array(list(parent_budgets), pa.list_(pa.string())),
            "budget": pa.array(list(parent_budgets.values()), pa.int64()),
        }
    )
    budgeted_leaves = weighted_leaves.join(
        leaves.sparkSession.createDataFrame(budget_table), "parent"
    )
    bucketed_leaves = budgeted_leaves.withColumn(
        BUCKET_COLUMN, coalesce(F.floor(log(capacity / weight) * 16), lit(0))
    )
    running_sums = with_running_sums(
        bucketed_leaves,
        ["parent"],
        [capacity / weight, "leaf"],
        {"rooms": capacity, "weights": weight},
    )
    remaining_budget = col("budget") - col("rooms_running") + capacity
    following_weight = greatest(col("weights_total") - col("weights_running"), lit(0.0))
    is_capped = capacity * (following_weight + weight) <= remaining_budget * weight
    leaf_stats = stage(
        running_sums.withColumns(
            {"left": remaining_budget, "later": following_weight, "is_full": is_capped}
        )
    )

    budget_pools = leaf_stats.filter(~col("is_full")).groupBy("parent")
    budget_pools = budget_pools.agg(
        F.max("left").alias("pool"), F.max(col("later") + weight).alias("sharers")
    )

    def prorate_tokens(cumulative_weight: Column) -> Column:
        # An offset just below 0.5 rounds ties consistently despite order-dependent float error.
        return F.floor(col("pool") * (cumulative_weight / col("sharers")) + 0.49999)

    share = prorate_tokens(col("later") + weight) - prorate_tokens(col("later"))
    quota = (
        when(col("is_full"), capacity).otherwise(least(share, capacity)).alias("quota")
    )
    return leaf_stats.join(stage(budget_pools), "parent", "left").select(
        *leaves.columns, quota
    )


def mix_documents(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture, returning each row once per zero-based `epoch` in which it is selected.

    The target size is `budget` tokens or, if unset, the fraction `share` of the corpus's tokens.
    No document is sampled more than `max_epochs` times. `draw` is a row's sampling key within its
    epoch; each leaf takes the shortest prefix in that order that meets its quota, so it overshoots
    by less than one document. `tokens` defaults to the word count; null or negative counts are
    treated as 0. Null is a valid node name. Rows with the same id, or with no id, are sampled
    together within their leaf. Leaves with no tokens are dropped, and empty input returns no rows.
    Existing `epoch` and `draw` columns are replaced; all other columns are preserved.

    Each leaf's cutoff is computed from token counts and applied as a filter; text is shuffled only
    if there are too many leaves to broadcast. Any number of leaves is supported, such as one per
    host. Non-leaf nodes, such as domains and languages, are collected to the driver.
    """
    leaf_path = array(*[col(level.column).cast("string") for level in levels])
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    doc_sizes = stage(
        documents.select(leaf_path.alias("leaf"), doc_id(), token_count.alias("tokens"))
    )

    leaf_totals = stage(
        doc_sizes.filter("tokens > 0")
        .groupBy("leaf")
        .agg(F.sum("tokens").alias("total"))
    )
    if budget is None:
        budget = round(share * (leaf_totals.agg(F.sum("total")).first()[0] or 0))
    quotas = allocate_leaf_quotas(
        leaf_totals.withColumn("room", col("total") * max_epochs), budget, levels
    )
    sampling_plan = stage(
        quotas.selectExpr(
            "leaf", "int(quota div total) AS whole_epochs", "quota % total AS rest"
        )
    )

    plan_col = temp_column_name()
    plan_structs = stage(_with_cutoffs(sampling_plan, doc_sizes, seed)).select(
        struct("*").alias(plan_col)
    )
    leaf_plan = col(plan_col)
    return (
        documents.join(plan_structs, leaf_path == leaf_plan["leaf"])
        .withColumn("epoch", explode(sequence(lit(0), leaf_plan["whole_epochs"])))
        .withColumn("draw", _sampling_key(seed, col("epoch")))
        .filter(
            (col("epoch") < leaf_plan["whole_epochs"])
            | (col("draw") <= leaf_plan["cut"])
        )
        .drop(plan_col)
    )


def _sampling_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, doc_id())


def _with_cutoffs(
    sampling_plan: DataFrame, doc_sizes: DataFrame, seed: int
) -> DataFrame:
    """Add `cut`, the sampling key at which a leaf's final epoch reaches `rest` tokens.

    To avoid sorting each leaf, tokens are summed into buckets by key prefix, and only the bucket
    containing the cutoff is refined in the next pass.
    """
    cutoff_buckets = sampling_plan.filter("rest > 0")
    key = _sampling_key(seed, col("whole_epochs"))
    in_bucket = lit(True)
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("bucket")
    )
    for prefix_bits in _KEY_BITS:
        bucket = shiftright(key, 64 - prefix_bits)
        cutoff_buckets = stage(
            doc_sizes.join(cutoff_buckets, "leaf")
            .filter(in_bucket)
            .groupBy("leaf", "whole_epochs", "rest", bucket.alias("bucket"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("rest", col("rest") - cumulative_tokens + col("tokens"))
            .filter(col("rest").between(1, col("tokens")))
            .drop("tokens")
        )
        in_bucket = bucket == col("bucket")
    return sampling_plan.join(
        cutoff_buckets.select("leaf", col("bucket").alias("cut")), "leaf", "left"
    )
