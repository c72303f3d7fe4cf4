import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

from strikemart.llm.line_frequency import LineThresholds, remove_frequent_lines
from strikemart.llm.text_quality import METRIC_COLUMNS, with_text_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
    split_words,
)

TWO_DOCUMENTS = LineThresholds(max_documents=2, max_share=1.0)


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_text_quality_metrics_match_reference(spark):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n\n \n \na\r\n",
        "x x x x",
        "a b c",
        "a b c",
        half_repeated,
        half_repeated.rpartition(" ")[0],
        prose(1, 49),
        prose(1, 50),
        prose(2, 300, vocabulary=6),
        prose(3, 500_000, vocabulary=150),
    ]
    rows = with_text_quality(documents(spark, enumerate(texts))).drop("text").collect()
    actual = {
        row.doc_id: tuple(row[name] for name in (*METRIC_COLUMNS, "base_failed"))
        for row in rows
    }
    assert actual == {
        doc_id: reference_text_stats(text) for doc_id, text in enumerate(texts)
    }


def test_line_frequency_counts_distinct_documents_per_host(spark):
    bodies = [prose(n, 20) for n in range(9)]
    rows = [
        (0, f"Page 1 of 20\n{bodies[0]}\n\npage 1 of 20", "a"),
        (1, f"{bodies[1]}\n  PAGE 7\tof 31 ", "a"),
        (2, "page 2 of 99\nshort", "a"),
        (3, f"Page 1 of 20\n{bodies[3]}", "b"),
        (4, f"menu\nmenu\nmenu\n{bodies[4]}", "b"),
        *[(n, bodies[5], "a") for n in (5, 6, 7, 7)],
    ]
    thresholds = replace(TWO_DOCUMENTS, copies_count_once=True)
    result = remove_frequent_lines(documents(spark, rows), limits=thresholds).collect()
    assert sorted(
        (row.doc_id, row.text, row.removed_lines, row.kept) for row in result
    ) == [
        (0, f"{bodies[0]}\n", [0, 3], True),
        (1, bodies[1], [1], True),
        (2, "short", [0], False),
        (3, rows[3][1], [], True),
        (4, rows[4][1], [], True),
        *[(n, bodies[5], [], True) for n in (5, 6, 7, 7)],
    ]


def test_identical_pages_are_boilerplate_but_duplicate_rows_count_once(spark):
    error_page = "Not found\nTry again\nGo home\nSorry"
    article = prose(0, 20)
    rows = [*[(n, error_page) for n in range(300)], *[(300, article)] * 300]
    result = remove_frequent_lines(documents(spark, rows)).collect()
    assert Counter((row.text, row.kept) for row in result) == {
        ("", False): 300,
        (article, True): 300,
    }


def test_count_and_share_thresholds_match_reference(spark):
    rng = random.Random(5)
    line_pool = [prose(n, 3) for n in range(60)]
    weights = [1 / (n + 1) for n in range(60)]
    rows = [
        (
            n,
            "\n".join(rng.choices(line_pool, weights, k=4)),
            rng.choice(["big"] * 8 + ["few", None]),
        )
        for n in range(200)
    ]
    docs_by_host_line = defaultdict(set)
    docs_by_host = defaultdict(set)
    for doc_id, text, host in rows:
        docs_by_host[host].add(doc_id)
        for line in text.split("\n"):
            docs_by_host_line[host, line].add(doc_id)

    def compute_expected(text: str, host: str) -> tuple:
        threshold = min(12, max(3, 0.2 * len(docs_by_host[host])))
        retained_lines = [
            line
            for line in text.split("\n")
            if len(docs_by_host_line[host, line]) <= threshold
        ]
        return "\n".join(retained_lines), 2 * len("".join(retained_lines)) >= len(
            text.replace("\n", "")
        )

    thresholds = LineThresholds(max_documents=12, max_share=0.2)
    result = remove_frequent_lines(documents(spark, rows), limits=thresholds).collect()
    assert {row.doc_id: (row.text, row.kept) for row in result} == {
        doc_id: compute_expected(text, host) for doc_id, text, host in rows
    }


def test_edge_case_rows_are_flagged_individually_and_preserve_columns(spark):
    long_text = "\n".join(["footer", "own line"] * 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (None, "footer\nfirst text"),
        (4, "footer"),
        (4, long_text),
    ]
    passthrough_columns = ("host", "line", "share", "content")
    docs_df = with_conflicting_columns(
        documents(spark, rows), "KEPT", *passthrough_columns
    )
    result = remove_frequent_lines(docs_df, limits=TWO_DOCUMENTS).collect()
    assert Counter((row.doc_id, row.text, row.kept) for row in result) == Counter(
        [
            (1, None, False),
            (2, "", False),
            (3, " \n ", False),
            (None, "first text", True),
            (4, "", False),
            (4, "\n".join(["own line"] * 50_000), True),
        ]
    )
    assert all(still_mine(row, *passthrough_columns) for row in result)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_frequent_lines(with_text_quality(documents(spark, []))).collect() == []
    )
