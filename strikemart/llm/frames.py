"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from strikemart.llm.arrays import lengths_to_offsets
from strikemart.session import default_setting
from strikemart.sources.scratch import materialize, scratch_scope

State = TypeVar("State")

_BITMAP_BITS = 1 << 24


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage, clean up their shuffle files, and read the result back.

    A staged table survives executor loss and appears in joins as a plain scan. That lets Spark
    broadcast it if it is small, or otherwise apply skew join optimization.
    """
    spark = rows.sparkSession
    with (
        default_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        default_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return materialize(rows)


def stage_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build` and delete any intermediate tables it staged."""
    with scratch_scope(keep_last=True):
        return stage(build())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_cols: Column | str) -> Column:
    """Build a key from the id, text and `extra_cols`, since ids may be null or duplicated."""
    return F.struct(doc_id(), xxhash64("text", *extra_cols).alias("content")).alias(
        "row_key"
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as top-level columns."""
    temp_col = temp_column_name()
    fields = {field: col(temp_col)[field] for field in field_names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def join_findings(
    rows: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `findings` and add `build_columns(finding)`; unmatched rows have a null finding.

    The first column of `findings` is matched to `join_key` and must be unique.
    """
    key_col = temp_column_name()
    finding_col = temp_column_name()
    lookup = (
        stage(findings)
        .select(findings.columns[0], F.struct("*"))
        .toDF(key_col, finding_col)
    )
    joined = rows.withColumn(key_col, join_key).join(lookup, key_col, "left")
    return joined.withColumns(dict(build_columns(col(finding_col)))).drop(
        key_col, finding_col
    )


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `doc_id` is possibly in `ids` and those definitely not.

    A broadcast bitmap of hashed ids acts as a Bloom filter, so `rows` is not shuffled. Its size is
    fixed, so it saturates at tens of millions of ids and no longer filters anything out.
    """
    slot = pmod(xxhash64(doc_id()), lit(_BITMAP_BITS))
    word = shiftright(slot, 6)
    bit = call_function("shiftleft", expr("1L"), slot.cast("int"))
    key_col = temp_column_name()
    bits_col = temp_column_name()
    bitmap = ids.groupBy(word.alias(key_col)).agg(bit_or(bit).alias(bits_col))
    joined = rows.join(F.broadcast(bitmap), word == col(key_col), "left")
    is_set = coalesce(col(bits_col).bitwiseAND(bit) != 0, lit(False))
    return joined.filter(is_set).drop(key_col, bits_col), joined.filter(~is_set).drop(
        key_col, bits_col
    )


def apply_preserving_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and return the original columns; only `input_cols` can be overwritten."""
    aliases = [
        name if name in input_cols else temp_column_name() for name in rows.columns
    ]
    return transform(rows.toDF(*aliases)).select(*aliases).toDF(*rows.columns)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used inside an array lambda."""
    return F.transform(array(value), func)[0]


def sort_into_shards(
    rows: DataFrame, sort_cols: Sequence[Column | str], weight_col: str
) -> DataFrame:
    """Sort rows globally, adding `shard` and `offset`, the sum of preceding weights in the shard.

    Range boundaries are sampled, so materialize the result before calling `compute_shard_offsets`.
    """

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            offsets = total + lengths_to_offsets(batch[weight_col].to_numpy())
            total = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    ordered = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sharded = ordered.withColumn("shard", spark_partition_id())
    schema = sharded.withColumn("offset", lit(0).cast("long")).schema
    return sharded.mapInArrow(add_offsets, schema)


def compute_shard_offsets(staged: DataFrame, weight_col: str) -> DataFrame:
    """Return one row per non-empty shard with `shard_start`, the total weight of earlier shards."""
    totals = sorted(staged.groupBy("shard").sum(weight_col).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    shards = pa.array([shard for shard, _ in totals], pa.int32())
    table = pa.table({"shard": shards, "shard_start": pa.array(offsets, pa.int64())})
    return staged.sparkSession.createDataFrame(table)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter that lazily calls `build` once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_state() -> State:
        if "state" not in broadcast.value:
            broadcast.value["state"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["state"]

    return get_state
