"""Aggregate expressions. All except `count_below` combine map-side, so they tolerate key skew."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    rint,
    sort_array,
    struct,
    when,
)


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))


def sum_by_option_type(option_type: str, col_name: str) -> Column:
    """Sum a column for the given option type (call or put)."""
    return sum_where(col("option_type") == option_type, col_name)


def stable_sum(col_name: str) -> Column:
    """Sum doubles with a bitwise-reproducible result, regardless of row order.

    Each value is split into an integer part and two 26-bit fractional parts. Their sums are exact
    for up to 2^27 rows and a total of up to 2^53.
    """
    return combine_stable_parts(*map(F.sum, split_stable_parts(col_name)))


def split_stable_parts(col_name: str) -> list[Column]:
    """Split a value into the three `stable_sum` parts, which support partial aggregation."""
    integer_part = rint(col_name)
    remainder = (col(col_name) - integer_part) * 2.0**26
    return [
        integer_part,
        rint(remainder),
        rint((remainder - rint(remainder)) * 2.0**26),
    ]


def combine_stable_parts(
    integer_part: Column, frac_high: Column, frac_low: Column
) -> Column:
    """Reconstruct a value from the outputs of `split_stable_parts` or their sums."""
    return integer_part + (frac_high + frac_low / 2.0**26) / 2.0**26


def first_by(
    value: str | Column, *order_by: str | Column, where: Column | None = None
) -> Column:
    """Return `value` from the first row matching `where`, sorted by `order_by`."""
    sort_key = struct(*order_by)
    return min_by(value, sort_key if where is None else when(where, sort_key))


def count_below(col_name: str, window: WindowSpec) -> Column:
    """Count the values in a sliding window that are less than the current row's value.

    Ranking functions do not accept a window frame, so the values are collected into an array.
    The frame must be bounded and include the current row.
    """
    return (
        array_position(sort_array(collect_list(col_name).over(window)), col(col_name))
        - 1
    )
