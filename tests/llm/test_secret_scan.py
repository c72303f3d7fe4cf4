"""Every credential in this file is made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

from strikemart.llm import queries, secret_scan
from strikemart.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    still_mine,
    with_conflicting_columns,
)

TUTORIAL_KEY = "AKIA" + "Q7W2E9R4T1Y6U3I8"
LEAKED_KEY = "AKIA" + "M5N8B2V7C4Z1L9K3"
DIGEST = "9f3a61c07be24d58"
BASE_KINDS = ("assign", "access", "hex")


def reference_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = [
        (keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
        ("(AKIA[A-Z0-9]+)", 18),
        ("([0-9a-f]+)", 16),
    ]
    spans = [
        (match.start(0 if whole_match else 1), kind_index, match.end(1))
        for kind_index, (pattern, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (BASE_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


def test_base_spans_match_regex_reference(spark):
    parts = ["token", "API_key", "ſecret", "=", ": ", '"', " ", "\n", "😀", "é", "AKIA"]
    parts += ["0123456789", "abcdef", "XYZ12", "token=", DIGEST, LEAKED_KEY]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklmnop",
        f"é {DIGEST} " * 30_000,
        *("".join(rng.choices(parts, k=30)) for _ in range(300)),
    ]
    actual = {
        row.doc_id: [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind in BASE_KINDS
        ]
        for row in scan_secrets(documents(spark, enumerate(texts))).collect()
    }
    assert actual == {
        doc_id: reference_spans(text) for doc_id, text in enumerate(texts)
    }


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f'😀 {DIGEST}api_key = "{LEAKED_KEY}"'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row.spans == "hex:2:19,assign:18:49,access:29:49"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)


def test_prefilters_keep_minimum_length_secrets(spark):
    texts = ['token :   "a.b/c.d/e.f="', "apikey=a.b/c.d/e.f=", LEAKED_KEY[:18], DIGEST]
    texts += ["AIza" + "-_3dE5gH7jK9mN1p", "db://u:é!3$😀&7(@", "+-_aB3dE5gH7jK9m" * 2]
    df = documents(spark, enumerate(texts))
    without_prefilters = [
        replace(pattern, screen="") for pattern in secret_scan.PATTERNS
    ]
    result = sorted(scan_secrets(df).collect())
    assert result == sorted(scan_secrets(df, patterns=without_prefilters).collect())
    kinds = [span.kind for row in result for span in row.secrets]
    assert kinds == ["assign", "assign", "access", "hex", "vendor", "url", "opaque"]


def test_owner_counts_distinguish_examples_from_leaks(spark):
    shared_token = "ghp_" + "aB3dE5gH7jK9mN1pQ2"
    private_token = "ghp_" + "zY8xW6vU4tS2rQ0oP9"
    rows = [
        *[
            (n, f"{TUTORIAL_KEY} {shared_token}", owner)
            for n, owner in enumerate([*"aabb", None])
        ],
        *[
            (n, f"{LEAKED_KEY} {private_token} {LEAKED_KEY}", "a")
            for n in (10, 11, 12, 13, 14, 15, 15)
        ],
        (20, "password = your_password_here, card 1234567890123456", "b"),
        (21, "postgres://app:w1nter-Sun$@db/main", "b"),
    ]
    result = scan_secrets(documents(spark, rows)).collect()
    secrets_by_doc = {
        row.doc_id: [
            (span.kind, span.status, span.repositories, span.owners)
            for span in row.secrets
        ]
        for row in result
    }
    assert len(result) == len(rows)
    assert secrets_by_doc[4] == [("access", "example", 5, 3)]
    assert secrets_by_doc[15] == [
        (kind, "live", 6, 1) for kind in ("access", "vendor", "access")
    ]
    assert secrets_by_doc[20] == [
        ("assign", "doubtful", 1, 1),
        ("hex", "doubtful", 1, 1),
    ]
    assert secrets_by_doc[21] == [("url", "live", 1, 1)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        *[(n, f"try {TUTORIAL_KEY}", f"owner {n}") for n in range(5)],
        (7, f'😀 token="x.{DIGEST}.y" é {LEAKED_KEY}'),
        (7, f"{DIGEST} é " * 30_000),
        (None, f"{LEAKED_KEY} ends"),
        (8, None),
        (9, ""),
    ]
    passthrough_cols = ("owner", "start", "spans", "value")
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets", *passthrough_cols)
    )
    result = redact_secrets(scanned_df).drop("secrets").collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [
            *[(n, f"try {TUTORIAL_KEY}") for n in range(5)],
            (7, '😀 token="[SECRET]" é [SECRET]'),
            (7, "[SECRET] é " * 30_000),
            (None, "[SECRET] ends"),
            (8, None),
            (9, ""),
        ]
    )
    assert all(still_mine(row, *passthrough_cols) for row in result)


def test_physical_plan_has_no_python_operators(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "stage", lambda df: df)
    monkeypatch.setattr("strikemart.llm.frames.stage", lambda df: df)
    redacted_df = redact_secrets(scan_secrets(documents(spark, [(1, DIGEST)])))
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(scan_secrets(documents(spark, []))).collect() == []
