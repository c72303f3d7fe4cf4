"""Publish the data catalog for both marts: table lineage and column profiles."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from strikemart import schemas
from strikemart.operators.profile import profile_columns
from strikemart.operators.quality import union_findings
from strikemart.plans.run import start_run
from strikemart.session import run_concurrently
from strikemart.sources import catalog, lineage
from strikemart.sources.tables import Table, TableSpec

_BAR_MART_TABLES = (catalog.BARS, catalog.BAR_FACTS, catalog.BAR_REGIME)


def publish_catalog(spark: SparkSession, options_mart: str, bar_mart: str) -> DataFrame:
    """Catalog the published tables of both built marts as stored; return their column profiles.

    `catalog_tables` lists each table's path, key, partitioning and upstream tables, and
    `catalog_columns` each column's type and profile. Both are overwritten in the options mart's
    directory. Each profiled table is read once and is not modified.
    """

    def get_table(spec: TableSpec) -> Table:
        return Table(
            spark, bar_mart if spec in _BAR_MART_TABLES else options_mart, spec
        )

    tables = {
        name: get_table(catalog.get_table_spec(spec_name))
        for spec_name, name in lineage.PUBLISHED.items()
    }
    with start_run(spark, "publish_catalog", options_mart, options_mart) as run:
        entries = [_describe_table(name, table) for name, table in tables.items()]
        arrow_table = pa.Table.from_pylist(
            entries, to_arrow_schema(schemas.CATALOG_TABLES)
        )
        run.publish(
            catalog.CATALOG_TABLES, spark.createDataFrame(arrow_table).coalesce(1)
        )
        profiles = run_concurrently(
            spark, *[partial(_profile_table, table) for table in tables.values()]
        )
        column_profiles = union_findings("table_name", dict(zip(tables, profiles)))
        return run.publish(catalog.CATALOG_COLUMNS, column_profiles)


def _describe_table(name: str, table: Table) -> dict:
    sources = lineage.UPSTREAM_TABLES[table.spec.name]
    return {
        "table_name": name,
        "folder": table.folder.path,
        "key_columns": list(table.spec.key),
        "partitioned_by": (
            list(table.partitioning.values()) if table.partitioning else []
        ),
        "built_from": [lineage.PUBLISHED.get(source, source) for source in sources],
    }


def _profile_table(table: Table) -> DataFrame:
    # The chain's `doc_id` is only a tiebreaker between loads and is not published.
    return profile_columns(table.read().drop("doc_id"))
