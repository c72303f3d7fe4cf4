"""Extract the main text of web pages using wrappers induced from each host's own pages.

Each page is parsed once. Simple tree matching aligns every distinct tree of a host with that host's
most common tree, assigning each node a slot. Counts across pages then identify which texts are
constant within a slot (template) and which slots vary (content).
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    map_from_entries,
    max_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from strikemart.llm.content_region import (
    CONSTANT,
    FIXED,
    VARYING,
    select_article_blocks,
)
from strikemart.llm.frames import stage, stage_and_cleanup
from strikemart.llm.html_blocks import parse_page
from strikemart.llm.texts import make_text_udf
from strikemart.llm.tree_matching import Tree, assign_slots

_PAGE_SCHEMA = (
    "shape string, nodes array<int>, texts array<string>, weights array<long>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for detecting template text, over the distinct pages of a host that fill its slot."""

    # Text is constant if it appears on at least two pages and on more than this fraction of them.
    constant_share: float = 0.5
    # Text reaching both this page count and this fraction is removed even inside the article body.
    fixed_pages: int = 5
    fixed_share: float = 0.9


def extract_main_text(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Replace `html` with the extracted article `text` and add a `template_blocks` count.

    Blocks are decoded, whitespace-normalized and joined with blank lines. Elements marked up as
    menus, ads, forms or comments are removed even if they vary. Pages with identical text count
    once, so duplicates never create a template. A page whose `url` has no host, or that is the
    only page of its host, is processed on its own. Null or empty HTML, or a page with no article,
    yields empty text; empty input returns no rows. Other columns are preserved unless an output
    column has the same name. Pages are never truncated, so memory use is linear in page size.

    The aggregations shuffle only hashes. Text is shuffled once, and only if the wrappers are too
    large to broadcast; Spark then splits skewed layouts across tasks.
    """
    parsed_df = stage(_parse_pages(pages_df))
    wrappers_df = stage_and_cleanup(
        lambda: _induce_wrappers(parsed_df.filter(col("host") != ""), thresholds)
    )
    return _apply_wrappers(parsed_df.join(wrappers_df, "layout", "left"))


def _induce_wrappers(parsed_df: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Build a wrapper for each `layout`: a map from each node to its slot's host-wide statistics."""
    aligned_df = stage(_align_nodes(parsed_df))
    slot_stats_df = stage(_compute_slot_stats(parsed_df, aligned_df, thresholds))
    wrapper = map_from_entries(collect_list(struct("node", "contents"))).alias(
        "wrapper"
    )
    nodes_df = aligned_df.select("layout", posexplode("slots").alias("node", "slot"))
    return nodes_df.join(slot_stats_df, "slot").groupBy("layout").agg(wrapper)


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    def parse_batch(htmls: pa.Array) -> pa.Array:
        element_types = {
            "nodes": pa.int32(),
            "texts": pa.string(),
            "weights": pa.int64(),
        }
        fields = {
            "shape": pa.string(),
            **{name: pa.list_(dtype) for name, dtype in element_types.items()},
        }
        return pa.array(
            [parse_page(html) for html in htmls.to_pylist()], pa.struct(fields)
        )

    host = lower(regexp_extract("url", "://([^/?#]*)", 1))
    parsed_df = pages_df.select(
        struct("*").dropFields("html", "text", "template_blocks").alias("row"),
        coalesce(host, lit("")).alias("host"),
        make_text_udf(parse_batch, _PAGE_SCHEMA)("html").alias("page"),
    )
    hashes = {
        "layout": xxhash64("host", "shape"),
        "keys": transform("texts", lambda text: xxhash64(text)),
    }
    return parsed_df.select("row", "host", "page.*").withColumns(hashes)


def _align_nodes(parsed_df: DataFrame) -> DataFrame:
    """Assign `slots` to the nodes of each distinct `layout` (a host and tree shape pair)."""

    def align_trees(shapes: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = zip(shapes.to_pylist(), seeds.to_pylist())
        slot_names = [assign_slots(Tree(shape), Tree(seed)) for shape, seed in pairs]
        return pa.array(slot_names, pa.list_(pa.string()))

    layouts_df = stage(parsed_df.groupBy("host", "shape", "layout").count())
    most_common_shape = max_by("shape", struct("count", "layout")).alias("seed")
    seeded_df = layouts_df.join(
        stage(layouts_df.groupBy("host").agg(most_common_shape)), "host"
    )
    aligned_df = seeded_df.withColumn(
        "names", make_text_udf(align_trees, "array<string>")("shape", "seed")
    )
    slot_hashes = transform("names", lambda name: xxhash64("host", name))
    return aligned_df.select("layout", slot_hashes.alias("slots"))


def _compute_slot_stats(
    parsed_df: DataFrame, aligned_df: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Compute each multi-page slot's `template` texts and mean non-template weight (`usual`).

    Constant texts appear on most of a slot's pages, so the map holds about one page's worth of blocks.
    """
    blocks_df = stage(
        parsed_df.join(aligned_df, "layout")
        .select(
            "slots",
            xxhash64("keys").alias("page"),
            inline(arrays_zip("nodes", "keys", "weights")).alias(
                "node", "key", "weight"
            ),
        )
        .groupBy(col("slots")[col("node")].alias("slot"), "key", "page")
        .agg(F.max("weight").alias("weight"))
    )
    slot_totals_df = stage(
        blocks_df.groupBy("slot")
        .agg(
            count_distinct("page").alias("slot_pages"),
            F.sum("weight").alias("slot_weight"),
        )
        .filter("slot_pages > 1")
    )
    page_share = col("pages") / col("slot_pages")
    is_fixed = (col("pages") >= thresholds.fixed_pages) & (
        page_share >= thresholds.fixed_share
    )
    kind_entries = collect_list(
        struct("key", when(is_fixed, FIXED).otherwise(CONSTANT))
    )
    templates_df = (
        blocks_df.groupBy("slot", "key")
        .agg(count("*").alias("pages"), F.sum("weight").alias("weight"))
        .filter("pages > 1")
        .transform(stage)
        .join(slot_totals_df, "slot")
        .filter(page_share > thresholds.constant_share)
        .transform(stage)
        .groupBy("slot")
        .agg(
            map_from_entries(kind_entries).alias("template"),
            F.sum("weight").alias("weight"),
        )
    )
    avg_weight = (col("slot_weight") - coalesce("weight", lit(0))) / col("slot_pages")
    contents = struct("template", avg_weight.alias("usual")).alias("contents")
    return slot_totals_df.join(templates_df, "slot", "left").select("slot", contents)


def _apply_wrappers(pages_df: DataFrame) -> DataFrame:
    """Apply each page's `wrapper`. The UDF only selects block indices, so text stays in the JVM."""

    def select_blocks(shapes: pa.Array, *block_columns: pa.Array) -> pa.Array:
        trees = {shape: Tree(shape) for shape in shapes.unique().to_pylist()}
        pages = zip(
            shapes.to_pylist(), *[column.to_pylist() for column in block_columns]
        )
        selected_idx = [
            select_article_blocks(trees[shape], *page) for shape, *page in pages
        ]
        return pa.array(selected_idx, pa.list_(pa.int32()))

    def classify_block(node: Column, key: Column) -> Column:
        return coalesce(col("wrapper")[node]["template"][key], lit(VARYING))

    avg_weights = transform("nodes", lambda node: col("wrapper")[node]["usual"])
    selected_idx = make_text_udf(select_blocks, "array<int>")(
        "shape", "nodes", "weights", "kinds", avg_weights
    )
    article_blocks = transform("chosen", lambda idx: col("texts")[idx])
    return (
        pages_df.withColumn("kinds", zip_with("nodes", "keys", classify_block))
        .withColumn("chosen", selected_idx)
        .select(
            "row.*",
            array_join(article_blocks, "\n\n").alias("text"),
            size(array_remove("kinds", VARYING)).alias("template_blocks"),
        )
    )
