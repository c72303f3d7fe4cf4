"""Tests for wrapper induction. All sites, articles and comments are synthetic."""

import html
import json
import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikemart.llm import queries
from strikemart.llm.content_region import VARYING, select_article_blocks
from strikemart.llm.html_blocks import parse_page
from strikemart.llm.tree_matching import Tree, match_trees, assign_slots
from strikemart.llm.wrapper_induction import extract_main_text
from tests.llm.corpus import prose, still_mine, with_conflicting_columns

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
LONG = prose("long", 60)


def extract_single_page(source: str) -> str:
    """Extract a page's article text without template information from other pages."""
    page = parse_page(source)
    empty_template = [VARYING] * len(page.nodes), [None] * len(page.nodes)
    block_indices = select_article_blocks(
        Tree(page.shape), page.nodes, page.weights, *empty_template
    )
    return "|".join(page.texts[index] for index in block_indices)


def paragraphs(texts) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>a &amp;lt; &#233;&nbsp;\n b<br>c<p>un<b>bro</b>ken",
            "a &lt; é b c|unbroken",
        ),
        (
            '<script>x = "</p><p>no";</script><!-- <p>no --><p title="a>b">yes<style>no',
            "yes",
        ),
        (
            "<title>no</title><ul><li>one<li>two</ul>three<hr>four</div></p>",
            "one|two|three|four",
        ),
        (
            "<p>a <i hidden>no</i>b<button>no</button><svg/> c<p style='display: none'>no",
            "a b c",
        ),
        ("<nav>no</nav><div class='top-ad'>no</div><footer>no</footer>", ""),
        (
            f"<aside>{LONG}</aside><p>yes</p><div id=comments><article>{LONG}</article></div>",
            "yes",
        ),
        (
            "<header><h1>no</h1></header><article><header><h1>a</h1>no</header>b</article>",
            "a|b",
        ),
        (
            "<form><ul><li><a href=x>no</a><li><a href=y>no</a></ul><h1>a</h1><p>b</form>",
            "a|b",
        ),
        (
            "<article><p>a<p><a href=x>b</a><form>no</form><table><tr><td>c<td>d</table>",
            "a|b|c|d",
        ),
        (
            f"<div class=with-sidebar><div><h1>a</h1><p>{LONG}</div><aside>no</aside>",
            f"a|{LONG}",
        ),
        (
            f"<div>no</div><div><h1>a</h1><section>b</section><section>{LONG}",
            f"a|b|{LONG}",
        ),
        (
            f"<article class=comments-open><h1>a</h1>b</article><div id=comments>{LONG}",
            "a|b",
        ),
        (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
    ids=lambda text: text[:24],
)
def test_extracts_visible_article_text(source, expected):
    assert extract_single_page(source) == expected


def random_tree(rng, depth=3):
    children = [
        random_tree(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)
    ]
    return [rng.choice("aab"), *children]


def largest_matching(one, other):
    """Return the maximum matching size by trying every order-preserving pairing of children."""
    if one[0] != other[0]:
        return 0
    return 1 + max(
        sum(map(largest_matching, left, right))
        for size in range(min(len(one), len(other)))
        for left in combinations(one[1:], size)
        for right in combinations(other[1:], size)
    )


def test_tree_matching_is_maximum_and_preserves_labels_parents_and_order():
    rng = random.Random(4)
    for _ in range(200):
        raw_trees = random_tree(rng), random_tree(rng)
        left, right = (Tree(json.dumps(tree)) for tree in raw_trees)
        pairs = dict(sorted(match_trees(left, right)))
        assert len(pairs) == largest_matching(*raw_trees)
        assert list(pairs.values()) == sorted(set(pairs.values()))
        assert all(left.labels[a] == right.labels[b] for a, b in pairs.items())
        assert all(
            pairs.get(left.parents[a]) == right.parents[b] for a, b in pairs.items()
        )


def test_aligns_thousands_of_distinct_siblings():
    wide_tree = Tree(
        json.dumps(["body", *[[f"h2.{prose(n, 1, 10**9)}"] for n in range(30_000)]])
    )
    assert assign_slots(wide_tree, wide_tree) == list(map(str, range(30_001)))


def test_inserted_subtree_does_not_shift_slots():
    seed = Tree('["body", ["div", ["h2"], ["p"]], ["div", ["ul"]]]')
    page = Tree('["body", ["div", ["p"]], ["div", ["h2"], ["p"]], ["div", ["ul"]]]')
    assert assign_slots(page, seed) == [
        "0",
        "0/div#1",
        "0/div#1/p#1",
        "1",
        "2",
        "3",
        "4",
        "5",
    ]


def unmarked_page(page_id, story, ad_word_count=5):
    """Build a page with no semantic markup and a terms section longer than any story."""
    cookie_banner = f"<div><p>{prose('cookies', 90)}</p></div>" * (page_id % 4 == 0)
    return (
        f"{cookie_banner}<div>{prose(('advert', page_id), ad_word_count)}</div>"
        f"<div><h2>{story[0]}</h2>{paragraphs([*story[1:], 'Tell your friends.'])}</div>"
        f"<div><ul><li>{prose('terms', 300)}</li></ul></div>"
    )


def marked_page(page_id, story):
    body = f"<article><h1>{story[0]}</h1>{paragraphs(story[1:])}</article>"
    return f"<div class=ad>{prose(('advert', page_id), 200)}</div>{body}"


def make_story(seed, words_per_block=30):
    return [prose((seed, block_index), words_per_block) for block_index in range(3)]


def make_sites():
    """Map each test case to its pages, as (url, html, expected article blocks) tuples."""
    stories = [
        make_story(n) + ["A line that most stories have."] * (n < 7) for n in range(12)
    ]
    plain_pages = [
        ("http://plain.example/", unmarked_page(n, story), story)
        for n, story in enumerate(stories)
    ]
    short_story = make_story("short", 2)
    original = make_story("original")
    near_duplicates = [
        original,
        [*original[:2], "An edit."],
        [original[0], "Another.", original[2]],
    ]
    long_story = [prose(n, 10) for n in range(20_000)]
    return {
        "template by repetition alone": plain_pages,
        "a longer advert": [
            ("https://PLAIN.example?q", unmarked_page(1, short_story, 70), short_story)
        ],
        "repeated rows": plain_pages[:1] * 30,
        "copies": [
            ("x://copies", marked_page(n, original), original) for n in range(9)
        ],
        "near copies": [
            ("x://near", marked_page(n, story), story)
            for n, story in enumerate(near_duplicates)
        ],
        "no host": [
            (url, marked_page(0, short_story), short_story)
            for url in (None, "", "no url")
        ],
        "no html": [
            ("http://plain.example/", source, []) for source in (None, "", " <p> ")
        ],
        "very long": [("x://long", marked_page(0, long_story), long_story)],
    }


SITES = make_sites()


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        {"page_id": page_id, "url": url, "html": source, "case": case}
        for case, pages in SITES.items()
        for page_id, (url, source, _) in enumerate(pages)
    ]
    table = pa.Table.from_pylist(rows, PAGES.append(pa.field("case", pa.string())))
    conflicting_cols = ("host", "row", "shape", "layout", "nodes", "page", "wrapper")
    pages_df = with_conflicting_columns(
        spark.createDataFrame(table).coalesce(3), "text", *conflicting_cols
    )
    result = extract_main_text(pages_df).orderBy("page_id").collect()
    assert all(still_mine(row, *conflicting_cols) for row in result)
    return result


@pytest.mark.parametrize("case", SITES)
def test_wrapper_extracts_exact_article_text(extracted, case):
    actual = [row.text for row in extracted if row["case"] == case]
    assert actual == ["\n\n".join(story) for *_, story in SITES[case]]


def test_unmarked_page_requires_other_pages_from_same_host():
    assert extract_single_page(unmarked_page(1, make_story(1))) == prose("terms", 300)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame(PAGES.empty_table())).collect() == []


def test_main_texts_report_matches_sample_articles(spark, data_root):
    def extract_article(source):
        parts = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    report = queries.main_texts(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row[:4] for row in report) == sorted(
        (*row, len(row[2])) for row in expected
    )
