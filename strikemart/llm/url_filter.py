"""Allow or block pages by URL using manual rules, falling back to host reputation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from strikemart.llm.frames import let, join_findings
from strikemart.llm.host_reputation import compute_host_reputation, normalize_host
from strikemart.llm.texts import word_count

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Gambling, pharmacy and adult keywords that flag a page as spam.
SPAM_WORDS = ("bets", "casino", "jackpot", "pills", "porn", "viagra", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, scoped to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first `://` to `/`, `?` or `#`), or an empty string."""
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    return coalesce(translate(host, _UPPER, _UPPER.lower()), lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def is_junk_page(
    html: Column | str, min_words: int = 50, spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Flag pages whose visible text is too short or contains a spam word.

    A heuristic label for crawls without manual labels. Null (unlabelled) for unfetched pages.
    """
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
    spam_pattern = rf"(?i)\b(?:{'|'.join(spam_words)})\b"
    return let(
        regexp_replace(html, markup_pattern, " "),
        lambda text: when(
            text.isNotNull(), (word_count(text) < min_words) | text.rlike(spam_pattern)
        ),
    )


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    **reputation_options: object,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low` to rows with a `url`.

    The longest matching rule applies, with ties going to the first listed. If none matches, a page
    is blocked when the lower posterior bound of its host's bad rate exceeds `max_bad_rate`.
    `labels_df` labels arbitrary pages by `url` and a boolean `bad`; every row with non-null `bad`
    is one observation. URLs that are null or lack `://` map to the empty host, which is scored like
    any other. URLs are never truncated, and empty input returns no rows. Existing columns are
    preserved unless an output column has the same name.
    """
    host_key = normalize_host(url_host("url")).alias("host")
    unlabelled_df = pages_df.select(host_key, lit(None).cast("boolean").alias("bad"))
    observations_df = labels_df.select(host_key, "bad").unionByName(unlabelled_df)
    reputation_df = compute_host_reputation(observations_df, **reputation_options)
    matched_rule = _match_longest_rule(col("host"), col("path"), rules)

    def build_verdict_columns(reputation: Column) -> dict[str, Column]:
        fallback_verdict = when(
            reputation["bad_rate_low"] > max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        return {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], fallback_verdict),
            "bad_rate": reputation["bad_rate"],
            "bad_rate_low": reputation["bad_rate_low"],
        }

    parsed_df = pages_df.withColumns({"host": url_host("url"), "path": url_path("url")})
    return join_findings(
        parsed_df,
        host_key,
        reputation_df.select("host", "bad_rate", "bad_rate_low"),
        build_verdict_columns,
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(is_match, struct(lit(rule.name), lit(rule.verdict)))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    longest_match = coalesce(*map(match_rule, sorted_rules), lit(None))
    return longest_match.cast("struct<name: string, verdict: string>")
