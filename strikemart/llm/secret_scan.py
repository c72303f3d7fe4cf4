"""Detect credentials and distinguish leaks from examples by their frequency across the corpus.

A tutorial key appears under many owners, while a leaked key appears under few. The scan uses only
built-in Spark functions, and candidates are grouped by their SHA-256 hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from strikemart.llm.frames import let, row_key, stage, join_findings
from strikemart.llm.texts import text_or_empty

EXAMPLE = "example"
LIVE = "live"
DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class SecretPattern:
    """Regular expressions for a candidate `value` and its required surrounding context."""

    kind: str
    value: str
    lead: str = ""
    trail: str = ""
    min_length: int = 1
    # Base patterns report every match; other patterns report only live matches.
    base: bool = False
    # Regexes that must all match within a value for it to be classified as live.
    needs: tuple[str, ...] = ()
    # Cheap prefilter regex; texts that fail it are skipped. Must cover all matches of `min_length`.
    screen: str = ""

    @property
    def regex(self) -> str:
        return f"{self.lead}(?:{self.value})" + (
            f"(?={self.trail})" if self.trail else ""
        )


# Patterns with the same prefilter share one pass over the text.
_LONG_WORD = r"[\w+-]{16}"
_ASSIGNED = r"[:=]\x20*+\S{8}"

PATTERNS = (
    SecretPattern(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
        base=True,
        screen=_ASSIGNED,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", base=True, screen=_LONG_WORD),
    SecretPattern(
        "hex", r"[0-9a-f]{16,}", base=True, needs=("[0-9]", "[a-f]"), screen=_LONG_WORD
    ),
    # Published token prefixes for code hosting, chat, payment and cloud services.
    SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
        screen=_LONG_WORD,
    ),
    SecretPattern(
        "url",
        r"[^\s/@]++",
        lead=r"://[^\s/:@]++:",
        trail="@",
        min_length=8,
        screen=_ASSIGNED,
    ),
    SecretPattern(
        "opaque",
        r"[A-Za-z0-9+_-]{32,}",
        needs=("[0-9]", "[a-z]", "[A-Z]"),
        screen=_LONG_WORD,
    ),
)

PLACEHOLDER = "(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{5}"
MIN_DISTINCT_CHARACTERS = 7


def scan_secrets(
    documents: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    min_example_repos: int = 5,
    min_example_owners: int = 3,
    patterns: Sequence[SecretPattern] = PATTERNS,
) -> DataFrame:
    """Add a `secrets` column with the spans found in each full text, sorted by start and pattern.

    Each span has a `start` and exclusive `end` in code points, the equivalent byte offsets, a
    `kind`, the counts of distinct `repositories` and `owners` containing its value, and a `status`:

    - "example" if both counts reach their thresholds;
    - otherwise "live" if the value has enough distinct characters, satisfies its pattern's `needs`
      and is not a placeholder;
    - otherwise "doubtful".

    A span covers only the secret value. `match_start` is the code point offset of the full match,
    including any prefix such as `password=`.

    Matches of the same kind are leftmost and non-overlapping. Null or empty text has no spans. Null
    repositories count as one per owner, and null owners count as one owner. Duplicate rows are
    counted once, but each receives its spans. Runtime is linear in text length, and empty input
    returns no rows. Other columns are preserved; an existing `secrets` column is replaced.
    """
    key = row_key(repository, owner)
    keyed = documents.select(
        key,
        xxhash64(repository).alias("repository"),
        xxhash64(owner).alias("owner"),
        text_or_empty().alias("text"),
    )
    candidates = stage(_locate_candidates(keyed, patterns))
    is_example = (col("repositories") >= min_example_repos) & (
        col("owners") >= min_example_owners
    )
    status = when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(DOUBTFUL)
    kind = lit([pattern.kind for pattern in patterns])[col("pattern")].alias("kind")
    is_base = lit([pattern.base for pattern in patterns])[col("pattern")]
    position_cols = ["start", "pattern", "end", "byte_start", "byte_end"]
    span = struct(
        *position_cols, kind, "repositories", "owners", "status", "match_start"
    )
    findings = (
        candidates.join(stage(_count_repositories_and_owners(candidates)), "digest")
        .withColumn("status", status)
        .filter(is_base | (col("status") == LIVE))
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return join_findings(
        documents,
        key,
        findings,
        lambda row: {"secrets": coalesce(row["spans"], array())},
    )


def redact_secrets(
    scanned: DataFrame,
    statuses: Sequence[str] = (LIVE, DOUBTFUL),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace spans that have one of `statuses` with `mask`; overlapping spans share one mask."""
    spans = F.filter("secrets", lambda span: span["status"].isin(*statuses))

    def apply_mask(data: Column) -> Column:
        # Sort starts and ends independently, and keep only the text from an end to the next start.
        ends = array_prepend(sort_array(spans["byte_end"]), 0)
        starts = array_append(spans["byte_start"], length(data))
        segments = zip_with(
            ends, starts, lambda a, b: when(a <= b, data.substr(a + 1, b - a))
        )
        return array_join(segments.cast("array<string>"), mask)

    redacted = let(text_or_empty().cast("binary"), apply_mask)
    return scanned.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    )


def _find_matches(keyed: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per match, with its length including the gap since the previous match."""

    def extract_matches(regex: str) -> Column:
        def zip_with_gaps(matches: Column) -> Column:
            gaps = F.slice(split("text", regex), 1, size(matches))
            return when(size(matches) > 0, zip_with(matches, gaps, _match_with_lengths))

        return let(regexp_extract_all("text", lit(regex), 0), zip_with_gaps)

    key_cols = ["row_key", "repository", "owner"]
    flags = {pattern.screen: f"passes_{i}" for i, pattern in enumerate(patterns)}
    pattern_matches = array(
        *[when(col(flags[p.screen]), extract_matches(p.regex)) for p in patterns]
    )
    return (
        keyed.withColumns(
            {flag: col("text").rlike(prefilter) for prefilter, flag in flags.items()}
        )
        .select(*key_cols, posexplode(pattern_matches).alias("pattern", "steps"))
        .select(*key_cols, "pattern", posexplode("steps").alias("number", "step"))
        .select(*key_cols, "pattern", "number", "step.*")
        .distinct()
    )


def _match_with_lengths(match: Column, gap: Column) -> Column:
    return struct(
        match.alias("match"),
        (length(gap) + length(match)).alias("chars"),
        (octet_length(gap) + octet_length(match)).alias("bytes"),
    )


def _locate_candidates(
    keyed: DataFrame, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Compute match offsets with a running sum, which stays linear regardless of match count."""

    def select_by_pattern(choices: Sequence[Column]) -> Column:
        return coalesce(
            *[when(col("pattern") == i, expr) for i, expr in enumerate(choices)]
        )

    value = col("value")
    running_window = Window.partitionBy("row_key", "pattern").orderBy("number")
    stripped = [regexp_replace("match", f"^{pattern.lead}", "") for pattern in patterns]
    required = [
        "^" + "".join(f"(?=.*{regex})" for regex in pattern.needs)
        for pattern in patterns
    ]
    has_diverse_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    looks_live = (
        has_diverse_chars
        & select_by_pattern([value.rlike(regex) for regex in required])
        & ~value.rlike(PLACEHOLDER)
    )
    end_offsets = {"end": F.sum("chars"), "byte_end": F.sum("bytes")}
    return (
        _find_matches(keyed, patterns)
        .withColumns(
            {
                name: total.over(running_window).cast("int")
                for name, total in end_offsets.items()
            }
        )
        .withColumn("value", select_by_pattern(stripped))
        .filter(
            length(value) >= select_by_pattern([lit(p.min_length) for p in patterns])
        )
        .select(
            "row_key",
            "repository",
            "owner",
            "pattern",
            (col("end") - length(value)).alias("start"),
            "end",
            (col("byte_end") - octet_length(value)).alias("byte_start"),
            "byte_end",
            (col("end") - length("match")).alias("match_start"),
            unhex(sha2(value, 256)).alias("digest"),
            looks_live.alias("looks_live"),
        )
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per digest, aggregating in three stages to avoid hot keys."""
    per_owner = candidates.groupBy("digest", "owner").agg(
        count_distinct("repository").alias("n")
    )
    return per_owner.groupBy("digest").agg(
        F.sum("n").alias("repositories"), count("*").alias("owners")
    )
