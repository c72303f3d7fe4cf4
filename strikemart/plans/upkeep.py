"""Compaction for atomic tables, which gain a folder with every load and streaming micro-batch."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from strikemart.sources.tables import Table, TableSpec

# A read that runs longer than this may have its files removed before it finishes.
GRACE_PERIOD = timedelta(hours=24)


def compact_tables(
    spark: SparkSession,
    tables: Mapping[str, Sequence[TableSpec]],
    grace: timedelta = GRACE_PERIOD,
) -> None:
    """Compact each partition into one folder and retire folders superseded more than `grace` ago.

    `tables` maps each root folder to its table specs; missing tables are skipped. The data is
    unchanged and concurrent readers are unaffected. Compaction is a write, so run it between loads.
    """
    for root, specs in tables.items():
        for spec in specs:
            if not (table := Table(spark, root, spec)).is_empty():
                table.compact()
                table.retire(grace.total_seconds())
