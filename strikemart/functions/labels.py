"""Expressions that map conditions to string labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first matching rule's label, or `default`. Null conditions do not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return all matching labels, comma-separated in rule order, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in rules.items()]
    )
