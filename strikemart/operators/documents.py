"""Parse the vendor's option chain documents: one JSON object per pull, with a contract array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    size,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField

from strikemart import schemas
from strikemart.functions.dates import hours_between, utc_hour
from strikemart.functions.fence import evaluate_once
from strikemart.functions.json_text import (
    as_count,
    finite_or_null,
    json_string,
    parse_fields,
    parse_number,
    parse_object,
)

PROVENANCE_COLUMNS = ["pull_date", "ticker", "provider", "pull_ts_utc"]
# Maps quote columns to the vendor's field names, where they differ.
VENDOR_FIELD_NAMES = {
    "option_symbol": "option",
    "price_change": "change",
    "opt_open": "open",
    "opt_high": "high",
    "opt_low": "low",
}

_ENTRY_FIELDS = [
    field
    for field in schemas.QUOTES
    if field.name not in (*PROVENANCE_COLUMNS, "underlying_close", "vendor_timestamp")
]
# Keep entries as raw JSON until exploded, so a malformed entry cannot invalidate its document.
PAYLOAD_SCHEMA = "timestamp string, data struct<close variant, options array<string>>"
# Fallback: a `close` object with duplicate keys is an invalid variant, but the document is usable.
_PAYLOAD_SCHEMA_WITHOUT_CLOSE = "timestamp string, data struct<options array<string>>"
ENTRY_SCHEMA = ", ".join(
    f"{VENDOR_FIELD_NAMES.get(f.name, f.name)} {'string' if f.dataType == StringType() else 'double'}"
    for f in _ENTRY_FIELDS
)


def _entry_column(field: StructField) -> Column:
    value = col(f"entry.{VENDOR_FIELD_NAMES.get(field.name, field.name)}")
    if field.dataType == IntegerType():
        return as_count(value).alias(field.name)
    if field.dataType == DoubleType():
        return finite_or_null(value).alias(field.name)
    return value.alias(field.name)


def _with_parsed_body(documents: DataFrame) -> DataFrame:
    """Add the parsed `body` and its entries as `options`, which is null for malformed documents."""
    # JSON string entries are unquoted on parsing, so an escaped one could be read as an object.
    entries = coalesce("body.data.options", "rest.data.options")
    variants = parse_fields(col("payload"), "data struct<options array<variant>>")[
        "data"
    ]["options"]
    non_strings = zip_with(
        entries,
        variants,
        lambda text, variant: when(json_string(variant).isNull(), text),
    )
    options = when(col("payload").contains("\\"), non_strings)
    parsed = documents.withColumn("body", parse_object(col("payload"), PAYLOAD_SCHEMA))
    fallback = when(
        col("body").isNull(),
        parse_object(col("payload"), _PAYLOAD_SCHEMA_WITHOUT_CLOSE),
    )
    return parsed.withColumn("rest", fallback).withColumn(
        "options", coalesce(options, entries)
    )


def parse_entries(documents: DataFrame) -> DataFrame:
    """Parse each document once and return one typed row per array entry.

    A document without entries still yields one row, which retains the payload if it is malformed.
    Split the result with `quote_rows` and `get_malformed_documents`.
    """
    is_malformed = col("options").isNull()
    header = _with_parsed_body(documents).select(
        "doc_id",
        *PROVENANCE_COLUMNS,
        "landed_at",
        is_malformed.alias("unreadable"),
        when(is_malformed, col("payload")).alias("payload"),
        parse_number(to_json("body.data.close")).alias("underlying_close"),
        coalesce("body.timestamp", "rest.timestamp").alias("vendor_timestamp"),
        "options",
    )
    return (
        header.select("*", posexplode_outer("options").alias("entry_no", "entry"))
        .withColumn("entry", evaluate_once(parse_fields(col("entry"), ENTRY_SCHEMA)))
        .select("*", *map(_entry_column, _ENTRY_FIELDS))
        .drop("options", "entry")
    )


def quote_rows(entries: DataFrame) -> DataFrame:
    """Return the entries that have an option symbol, with their document ID and array index."""
    quotes = entries.filter(col("option_symbol").isNotNull())
    return quotes.select("doc_id", "entry_no", *schemas.QUOTES.names)


def get_malformed_documents(entries: DataFrame) -> DataFrame:
    """Return documents that are not a well-formed JSON object with an array at `data.options`."""
    return entries.filter("unreadable").select(*schemas.DOCUMENTS.names)


def chain_flatten(documents: DataFrame) -> DataFrame:
    """Flatten valid documents into one typed quote per contract entry, without deduplicating."""
    return quote_rows(parse_entries(documents))


def count_document_entries(documents: DataFrame) -> DataFrame:
    """Replace each payload with its counts of `entries` and distinct `symbols`.

    Both are null for a malformed document.
    """
    symbols = transform(
        "options", lambda entry: parse_fields(entry, "option string")["option"]
    )
    parsed = _with_parsed_body(documents).withColumn("listed", array_compact(symbols))
    is_valid = col("listed").isNotNull()
    counts = {
        "has_payload": col("payload").isNotNull(),
        "entries": when(is_valid, size("listed")).cast("bigint"),
        "symbols": when(is_valid, size(array_distinct("listed"))).cast("bigint"),
    }
    return parsed.withColumns(counts).drop(
        "payload", "body", "rest", "options", "listed"
    )


def with_pull_hour(documents: DataFrame) -> DataFrame:
    """Add `window_start`, the UTC hour of the pull."""
    return documents.withColumn("window_start", utc_hour("pull_ts_utc"))


def summarise_hourly_ingestion(
    document_counts: DataFrame, late_hours: float = 26
) -> DataFrame:
    """Summarise landed, malformed and late-arriving documents per provider and pull hour."""
    is_late = hours_between("pull_ts_utc", "landed_at") > late_hours
    return document_counts.groupBy("provider", "window_start").agg(
        count("*").alias("documents"),
        count_distinct("ticker").alias("tickers"),
        count_if(col("entries").isNull()).alias("unreadable"),
        F.sum(coalesce("entries", lit(0))).alias("entries"),
        count_if(is_late).alias("late_documents"),
        F.max("landed_at").alias("last_landed_at"),
    )
