"""Pre-aggregated findings for contract data quality tests, a few rows per ticker-day.

Every contract test is scoped to a single ticker-day. A mart persists these findings so that a run
can count violations over the full history while reading only the contracts of changed days.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from strikemart.operators.dealing import Partitioner, undealt
from strikemart.operators.quality import (
    FACT_GRAIN,
    GREEK_NULL_COUNTS,
    has_any_null,
    exceeds_null_rate,
    has_unknown_label,
)
from strikemart.operators.skew import get_local_group_keys
from strikemart.schemas import CONTRACT_DAY, TICKER_DAY

# Findings evaluated later, because an instrument's thresholds may change: the daily quote count
# and the daily fact count per spot. Every other finding is the name of a failed test.
QUOTES, SPOT = "quotes", "spot"
CONTRACT_TESTS = """
    chain_spot_not_null fact_type_not_null keys_not_null labels_accepted keys_unique
    fact_grain_unique greek_null_rate
""".split()


def explode_failed_tests(
    df: DataFrame, conditions: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Emit each row once per matching {test: failure condition}, with the test in `output_col`."""
    failed = array_compact(
        array(*[when(fails, test) for test, fails in conditions.items()])
    )
    return df.filter(reduce(or_, conditions.values())).withColumn(
        output_col, explode(failed)
    )


def pull_findings(
    chain: DataFrame,
    facts: DataFrame,
    flow: DataFrame,
    partitioner: Partitioner = undealt,
) -> DataFrame:
    """Compute `row_count` per ticker-day and `finding`, and per `price` for spot findings.

    Each table is scanned once for all its tests.
    """
    flow_findings = _unpivot_findings(
        flow.filter(has_unknown_label("flow_pressure_label")), labels_accepted=lit(1)
    )
    findings = (
        _compute_chain_findings(chain, partitioner)
        .union(_compute_fact_findings(facts, partitioner))
        .union(flow_findings)
    )
    grouped = findings.groupBy(*TICKER_DAY, "finding", "price")
    return grouped.agg(F.sum("row_count").alias("row_count"))


def _compute_chain_findings(chain: DataFrame, partitioner: Partitioner) -> DataFrame:
    quotes = partitioner(chain, CONTRACT_DAY)
    key_counts = quotes.groupBy(*get_local_group_keys(quotes, CONTRACT_DAY)).agg(
        F.count("*").alias("total"), F.count("underlying_close").alias("spots")
    )
    total = col("total")
    return _unpivot_findings(
        key_counts,
        chain_spot_not_null=total - col("spots"),
        keys_not_null=when(has_any_null(CONTRACT_DAY), total),
        keys_unique=total > 1,
        **{QUOTES: total},
    )


def _compute_fact_findings(facts: DataFrame, partitioner: Partitioner) -> DataFrame:
    """Flag violations and duplicate grain keys, then aggregate by spot and by day in one pass."""
    violations = {
        "fact_type_not_null": has_any_null(["option_type"]),
        "keys_not_null": has_any_null([*CONTRACT_DAY, "expiry", "strike", "spot"]),
        "labels_accepted": has_unknown_label("option_type", "series_type"),
    }
    null_flags = {
        name: has_any_null([column]) for name, column in GREEK_NULL_COUNTS.items()
    }
    flagged = partitioner(facts.withColumns(violations | null_flags), FACT_GRAIN)
    grain_window = Window.partitionBy(
        *get_local_group_keys(flagged, FACT_GRAIN)
    ).orderBy("spot")
    groups = (
        flagged.withColumn("is_second", row_number().over(grain_window) == 2)
        .groupingSets([[*TICKER_DAY, "spot"], TICKER_DAY], *TICKER_DAY, "spot")
        .agg(
            (grouping("spot") == 0).alias("of_spot"),
            F.count("*").alias("total"),
            count_if("is_second").alias("repeated"),
            *[count_if(name).alias(name) for name in violations | null_flags],
        )
    )
    total = col("total")
    is_spot_level = col("of_spot")
    return _unpivot_findings(
        groups,
        col("spot"),
        fact_grain_unique=when(~is_spot_level, col("repeated")),
        greek_null_rate=~is_spot_level & exceeds_null_rate(null_flags),
        **{name: when(is_spot_level, col(name)) for name in violations},
        **{SPOT: when(is_spot_level, total)},
    )


def _unpivot_findings(
    groups: DataFrame, price: Column | None = None, **counts: Column
) -> DataFrame:
    """Unpivot `counts`, keyed by finding name, to one row per positive count. True counts as 1."""
    findings = [
        struct(lit(name).alias("finding"), count.cast("bigint").alias("row_count"))
        for name, count in counts.items()
    ]
    price_col = lit(price).cast("double").alias("price")
    return groups.select(*TICKER_DAY, price_col, inline(array(*findings))).filter(
        "row_count > 0"
    )
