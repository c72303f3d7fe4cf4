"""Select a page's article from its varying template slots, which may also hold ads and teasers."""

from collections import Counter
from collections.abc import Sequence

from strikemart.llm.html_blocks import TEXT_TAGS
from strikemart.llm.tree_matching import Tree

# Block kinds, relative to the same slot on the host's other pages: page-specific (VARYING), shared
# by most pages (CONSTANT), or frequent enough to be boilerplate in any position (FIXED).
VARYING, CONSTANT, FIXED = 0, 1, 2

# Weight multiplier for text inside an <article>.
_ARTICLE_BONUS = 4
# Fraction of the top container's score that another under the same headline needs to be included.
_MIN_RELATED_SECTION_RATIO = 0.3


def select_article_blocks(
    tree: Tree,
    nodes: Sequence[int],
    weights: Sequence[int],
    kinds: Sequence[int],
    avg_weights: Sequence[float | None],
) -> list[int]:
    """Return the indices of the article's blocks, in document order.

    `avg_weights` holds the mean weight of varying text in each block's slot across the host. When
    available, it replaces the page's own weight, so a short article still outscores a long ad.
    """
    scores = _score_containers(tree, nodes, weights, kinds, avg_weights)
    if not scores:
        return []
    top_node = max(scores, key=scores.get)
    region = _expand_to_similar_nodes(
        tree, _find_enclosing_article(tree, top_node) or top_node
    )
    first_block = next(i for i, node in enumerate(nodes) if node in region)

    varying = [i for i, kind in enumerate(kinds) if kind == VARYING]
    headlines = [i for i in varying if tree.tags[nodes[i]] == "h1"]
    preceding_headline = [i for i in headlines if i < first_block][-1:]
    if any(nodes[i] in region for i in headlines):
        preceding_headline = []
    for ancestor in tree.lineage(top_node)[1:-1][:2] if preceding_headline else ():
        if nodes[preceding_headline[0]] in tree.subtree(ancestor):
            min_score = _MIN_RELATED_SECTION_RATIO * scores[top_node]
            sections = (
                node for node in tree.subtree(ancestor) if scores[node] >= min_score
            )
            region = region.union(
                [nodes[preceding_headline[0]]], *map(tree.subtree, sections)
            )
            break

    region_blocks = [i for i, node in enumerate(nodes) if node in region]
    candidates = sorted(
        {*preceding_headline, *range(region_blocks[0], region_blocks[-1] + 1)}
    )
    # Keep text shared by a few articles if it appears among page-specific paragraphs.
    content_nodes = {nodes[i] for i in candidates if kinds[i] == VARYING} or region
    return [
        i
        for i in candidates
        if kinds[i] != FIXED
        and (nodes[i] in content_nodes or _is_title(tree, nodes[i]))
    ]


def _score_containers(
    tree: Tree,
    nodes: Sequence[int],
    weights: Sequence[int],
    kinds: Sequence[int],
    avg_weights: Sequence[float | None],
) -> Counter:
    """Score containers by the varying text in their own paragraphs, omitting zero scores."""
    node_weights = Counter()
    for node, weight, kind, avg_weight in zip(nodes, weights, kinds, avg_weights):
        if kind == VARYING:
            node_weights[node] = (
                node_weights[node] + weight if avg_weight is None else avg_weight
            )
        elif kind == CONSTANT and _find_enclosing_article(tree, node):
            # A page with near-duplicates may have no unique text, but must not count as empty.
            node_weights[node] += 1
    scores = Counter()
    for node, weight in node_weights.items():
        container = next(n for n in tree.lineage(node) if tree.tags[n] not in TEXT_TAGS)
        scores[container] += weight * (
            _ARTICLE_BONUS if _find_enclosing_article(tree, node) else 1
        )
    return +scores


def _find_enclosing_article(tree: Tree, node: int) -> int | None:
    return next((n for n in tree.lineage(node) if tree.tags[n] == "article"), None)


def _is_title(tree: Tree, node: int) -> bool:
    return tree.tags[node] == "h1" and _find_enclosing_article(tree, node) is not None


def _expand_to_similar_nodes(tree: Tree, node: int) -> set[int]:
    """Return the subtrees of all nodes with the label path of `node`, to cover split articles.

    A div or td without a class or id is too generic to match, unless it is a leaf paragraph inside
    a container.
    """
    is_paragraph = not tree.children[node] and bool(tree.parents[node])
    if tree.labels[node] in ("div", "td") and not is_paragraph:
        return set(tree.subtree(node))
    matches = [0]
    for path_node in reversed(tree.lineage(node)[:-1]):
        label = tree.labels[path_node]
        matches = [
            n
            for parent in matches
            for n in tree.children[parent]
            if tree.labels[n] == label
        ]
    return set().union(*map(tree.subtree, matches))
