"""Remove boilerplate lines that appear in many documents from the same host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strikemart.llm.frames import let, row_key, stage, join_findings
from strikemart.llm.texts import normalize_whitespace


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for detecting per-host boilerplate and rejecting documents with too much of it."""

    # Always remove a line that appears in more than this many documents.
    max_documents: int = 200
    # Also remove a line above this share of the host's documents, unless in at most `safe_documents`.
    max_share: float = 0.01
    safe_documents: int = 3
    # Reject a document if more than this share of its characters is removed.
    max_removed_share: float = 0.5
    # Whether to count documents with identical text once, leaving duplicates to deduplication.
    copies_count_once: bool = False


def normalize_line(line: Column) -> Column:
    """Normalize a line so that comparisons ignore case, spacing and digit values."""
    return regexp_replace(lower(normalize_whitespace(line)), "[1-9]", "0")


def remove_frequent_lines(
    documents: DataFrame,
    host: Column | str = "source",
    limits: LineThresholds = LineThresholds(),
) -> DataFrame:
    """Remove each host's frequent lines from `text` and flag the documents to keep.

    Adds `removed_lines` (zero-based line numbers), `removed_share` (of normalized characters)
    and `kept`, replacing columns with those names and preserving all others. Documents are
    distinct if their ids or texts differ, so many identical error pages count as boilerplate,
    while a duplicate row counts once. Null hosts are grouped together. Blank lines are preserved.
    Null or blank text is unchanged, with `kept` set to false. Empty input returns no rows.

    Each line produces one row of hashes, so long texts cost more. Counting shuffles only the
    hashes; the text is shuffled only if the caller reads it.
    """
    line_hashes = stage(_hash_lines(documents, host))
    frequent_lines = stage(_find_frequent_lines(line_hashes, limits)).withColumn(
        "frequent", lit(True)
    )
    removed_chars = F.sum(when(col("frequent"), col("chars")).otherwise(0))
    removal_stats = (
        line_hashes.join(frequent_lines, ["host", "line"], "left")
        .groupBy("doc_id", "content")
        .agg(
            sort_array(collect_set(when(col("frequent"), col("number")))).alias(
                "lines"
            ),
            (removed_chars / F.sum("chars")).alias("share"),
        )
        .select(struct("doc_id", "content").alias("row_key"), "lines", "share")
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        cleaned_text = _remove_lines(col("text"), stats["lines"])
        return {
            "text": when(stats["share"] > 0, cleaned_text).otherwise(col("text")),
            "removed_lines": coalesce(stats["lines"], array().cast("array<int>")),
            "removed_share": coalesce(stats["share"], lit(0.0)),
            "kept": coalesce(stats["share"] <= limits.max_removed_share, lit(False)),
        }

    return join_findings(documents, row_key(host), removal_stats, build_output_columns)


def _hash_lines(documents: DataFrame, host: Column | str) -> DataFrame:
    keyed_docs = documents.select(row_key(host), xxhash64(host).alias("host"), "text")
    lines = keyed_docs.select(
        "row_key.*", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    return (
        lines.filter(col("line").rlike(r"\S"))
        .withColumn("line", normalize_line(col("line")))
        .withColumns({"chars": length("line"), "line": xxhash64("line")})
    )


def _find_frequent_lines(line_hashes: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the (host, line) hash pairs whose document frequency exceeds the thresholds.

    Distinct counts shuffle by document first, which avoids skew from a hot line or host.
    """
    doc_count = count_distinct(
        "content" if limits.copies_count_once else xxhash64("content", "doc_id")
    )
    host_counts = stage(
        line_hashes.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    threshold = least(
        lit(limits.max_documents), limits.max_share * col("host_documents")
    )
    return (
        line_hashes.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(col("documents") > min(limits.safe_documents, limits.max_documents))
        .join(host_counts, "host")
        .filter(col("documents") > threshold)
        .select("host", "line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
