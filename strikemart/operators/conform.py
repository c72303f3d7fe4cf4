"""Conform DataFrames to a declared schema."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructField, StructType


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Select, order and cast the columns of `df` to match `schema`.

    Missing columns get their default, or null. Existing columns keep their values, including nulls.
    A null in a `required` column fails the job that evaluates it, so a write commits nothing.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_field(field: StructField) -> str | Column:
        name = field.name
        if input_types.get(name) == field.dataType and name not in required:
            return name
        value = col(name) if name in input_types else lit((defaults or {}).get(name))
        value = value.cast(field.dataType)
        if name in required:
            value = coalesce(value, raise_error(f"{name} must not be null"))
        return value.alias(name)

    return df.select(*[conform_field(field) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    return conform_to_schema(spark.range(0).limit(0), schema)
