"""Optimization barriers that stop Catalyst from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream filters.

    Pushing a predicate below a projection inlines the expression at every reference. A generator
    blocks that pushdown, even if it yields a single row.
    """
    return explode(array(expr))


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating each field once (see `evaluate_once`)."""
    return inline(array(struct_col))


def share_exchange(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a barrier so multiple consumers of `df` in one query share a scan and a shuffle.

    Spark only reuses an exchange between identical plans, so this blocks column pruning and
    predicate pushdown. `partition_cols` bypass the barrier to preserve the partitioning.
    """
    value_cols = [name for name in df.columns if name not in partition_cols]
    return df.select(*partition_cols, expand_struct_once(struct(*value_cols)))
