"""Resolve a host's registered domain using rules in the Public Suffix List format."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    substring_index,
    when,
)

# Spark bundles the list as part of its HTTP client dependency.
_BUNDLED_LIST = "mozilla/public-suffix-list.txt"


def parse_rules(text: str) -> list[str]:
    """Parse a suffix list, adding the Punycode form of each internationalized rule."""
    entries = (line.split()[0].lower() for line in text.splitlines() if line.strip())
    rules = {entry for entry in entries if not entry.startswith("//")}

    def to_ascii(label: str) -> str:
        return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"

    return sorted(rules | {".".join(map(to_ascii, rule.split("."))) for rule in rules})


def load_bundled_rules(spark: SparkSession) -> list[str]:
    """Load the rules from Spark's classpath. They are several years old; prefer a current list."""
    resource = spark._jvm.java.lang.ClassLoader.getSystemResource(_BUNDLED_LIST)
    if resource is None:
        raise FileNotFoundError(
            f"{_BUNDLED_LIST} is not on the class path; pass suffix rules"
        )
    return parse_rules(
        spark._jvm.org.apache.commons.io.IOUtils.toString(resource, "UTF-8")
    )


def with_domain(hosts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add the public `suffix` and `domain` (suffix plus one label) for each distinct `host`.

    The longest matching rule takes precedence. "*.ck" matches any single label, and "!www.ck" is
    an exception to that wildcard. If no rule matches, the suffix is the last label. An IP address
    is its own domain, and all IP addresses share one suffix.
    """
    rules_table = pa.table(
        {
            "tail": pa.array([rule.lstrip("!*.") for rule in rules], pa.string()),
            "labels": pa.array(
                [rule.count(".") + (rule[0] != "!") for rule in rules], pa.int32()
            ),
            "exception": pa.array([rule[0] == "!" for rule in rules], pa.bool_()),
        }
    )
    max_labels = max((rule.count(".") + 1 for rule in rules), default=1)
    suffixes = array(
        *[substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    exception_labels = F.max(when(col("exception"), col("labels")))
    matches = (
        hosts.select("host", explode(suffixes).alias("tail"))
        .join(broadcast(hosts.sparkSession.createDataFrame(rules_table)), "tail")
        .groupBy("host")
        .agg(coalesce(exception_labels, F.max("labels")).alias("labels"))
    )
    is_ip_address = col("host").rlike(r"^([\d.]+\z|\[)")
    suffix, domain = (
        expr(f"substring_index(host, '.', -nvl(labels, 1) - {n})") for n in (0, 1)
    )
    columns = {
        "domain": when(is_ip_address, col("host")).otherwise(domain),
        "suffix": when(is_ip_address, "(address)").otherwise(suffix),
    }
    return hosts.join(matches, "host", "left").withColumns(columns).drop("labels")
