"""Builders for small test rows. All tickers, prices and vendors in the tests are fictional."""

import json
import uuid
from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemart import schemas
from strikemart.sources.commits import REPLACED
from strikemart.sources.inputs import INPUT_SCHEMAS

MONDAY = date(2025, 1, 6)
EXPIRY = date(2025, 2, 14)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def timestamp_at(offset: int, hour: float = 21) -> datetime:
    return datetime.combine(day(offset), time(), timezone.utc) + timedelta(hours=hour)


def symbol(
    strike: float = 20, side: str = "C", expiry: date = EXPIRY, root: str = "ABC"
) -> str:
    return f"{root}{expiry:%y%m%d}{side}{round(strike * 1000):08d}"


def quote(
    option_symbol: str = symbol(), on: int = 0, hour: float = 21, **overrides
) -> dict:
    return {
        "pull_date": day(on),
        "ticker": "ABC",
        "provider": "feed",
        "pull_ts_utc": timestamp_at(on, hour),
        "option_symbol": option_symbol,
        "open_interest": 100,
        "gamma": 0.05,
        "underlying_close": 20.0,
        **overrides,
    }


def fact(
    strike: float = 20, side: str = "C", expiry: date = EXPIRY, on: int = 0, **overrides
) -> dict:
    return {
        **quote(symbol(strike, side, expiry), on),
        "expiry": expiry,
        "strike": strike,
        "option_type": {"C": "call", "P": "put"}.get(side),
        "dte": (expiry - day(on)).days,
        "spot": 20.0,
        "volume": 0,
        "gex_contribution": 0.0,
        "series_type": "MONTHLY",
        **overrides,
    }


def position(position_id: str = "p1", **overrides) -> dict:
    holdings = {
        "warrant_strike": 20.0,
        "warrant_qty": 10,
        "warrant_expiry": EXPIRY,
        "share_qty": 5,
    }
    return {"position_id": position_id, "ticker": "ABC", **holdings, **overrides}


def entry(
    option: str | None = symbol(), open_interest: object = 100, **overrides
) -> dict:
    return {
        "option": option,
        "open_interest": open_interest,
        "gamma": 0.05,
        **overrides,
    }


def document(
    doc_id: int, *entries: object, on: int = 0, hour: float = 21, **overrides
) -> dict:
    return {
        "doc_id": doc_id,
        "ticker": "ABC",
        "provider": "feed",
        "pull_date": day(on),
        "pull_ts_utc": timestamp_at(on, hour),
        "landed_at": timestamp_at(on, hour + 1),
        "payload": json.dumps(
            {"timestamp": "late", "data": {"close": 20, "options": entries}}
        ),
        **overrides,
    }


def vendor_bar(
    on: int, pulled_on: int, close: float | None = 100.0, **overrides
) -> dict:
    metadata = {
        "ticker": "ABC",
        "provider": "feed",
        "pull_ts_utc": timestamp_at(pulled_on),
        "bar_ts": timestamp_at(on, 5),
    }
    return {
        **metadata,
        "bar_high": 110.0,
        "bar_low": 90.0,
        "bar_close": close,
        **overrides,
    }


def _to_arrow(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing columns with null."""
    spark_schema = schemas.parse_schema(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(spark_schema, rows), spark_schema)


def make_facts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.CONTRACT_FACTS, list(rows))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named input tables."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = INPUT_SCHEMAS[name.removeprefix("later_")]
        pq.write_table(
            _to_arrow(schema, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def collect_tuples(df: DataFrame, columns: str, by: str | None = None) -> list[tuple]:
    """Collect the space-separated `columns` as tuples, ordered by `by` (default: `columns`)."""
    sorted_df = df.orderBy(*(by or columns).split()).select(*columns.split())
    return [tuple(row.values()) for row in sorted_df.toArrow().to_pylist()]


def values(df: DataFrame, column: str, by: str | None = None) -> list:
    return [value for (value,) in collect_tuples(df, column, by)]


def data_files(folder: Path) -> set[Path]:
    """Return the Parquet files under `folder`, excluding those in a `REPLACED` directory."""
    return {file for file in folder.rglob("*.parquet") if REPLACED not in file.parts}


def corrupt_files(files: Collection[Path]) -> None:
    """Overwrite files with invalid content so that any job reading one fails."""
    assert files
    for file in files:
        file.write_text("spoilt for the test")
