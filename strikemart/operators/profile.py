"""Single-pass column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from strikemart.functions.dates import utc_date

# An HLL sketch with 2^14 registers has a standard error of 0.8% and is exact at low cardinality.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count, min, max and approximate distinct count.

    Each task shuffles one row of counts and sketches, regardless of table size. Doubles are
    continuous measures, so they get no distinct count. Timestamps are profiled by UTC date.
    """
    return df.agg(array(*map(_profile_struct, df.schema)).alias("all")).select(
        inline("all")
    )


def _profile_struct(field: StructField) -> Column:
    value = col(field.name)
    dtype = field.dataType.simpleString()
    null = lit(None)
    # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    bounds = {"min": F.min(value), "max": F.max(value)}

    def as_number(bound: Column) -> Column:
        return (bound if dtype in ("int", "bigint", "double") else null).cast("double")

    def as_date(bound: Column) -> Column:
        if dtype == "timestamp":
            return utc_date(bound)
        return bound if dtype == "date" else null.cast("date")

    distinct_count = null if dtype == "double" else hll_sketch_estimate(sketch)
    return struct(
        lit(field.name).alias("column_name"),
        lit(dtype).alias("data_type"),
        count("*").alias("row_count"),
        (count("*") - count(value)).alias("null_count"),
        distinct_count.cast("bigint").alias("distinct_count"),
        *[as_number(bound).alias(f"{stat}_number") for stat, bound in bounds.items()],
        *[as_date(bound).alias(f"{stat}_date") for stat, bound in bounds.items()],
    )
