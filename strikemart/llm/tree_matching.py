"""Simple tree matching: the maximum node matching that preserves labels, parents and order."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from operator import attrgetter
from typing import NamedTuple

_LAST = attrgetter("last")
_SIZE = attrgetter("size")


class Tree:
    """A labelled tree parsed from nested JSON lists, with nodes indexed in preorder."""

    def __init__(self, shape: str):
        self.labels: list[str] = []
        self.parents: list[int | None] = []
        self.children: list[list[int]] = []
        self.ends: list[int] = []
        self._add(json.loads(shape), None)
        self.tags = [label.partition(".")[0] for label in self.labels]

    def _add(self, nested: list, parent: int | None) -> int:
        node = len(self.labels)
        self.labels.append(nested[0])
        self.parents.append(parent)
        self.children.append([])
        self.ends.append(node)
        self.children[node] = [self._add(child, node) for child in nested[1:]]
        self.ends[node] = len(self.labels)
        return node

    def subtree(self, node: int) -> range:
        return range(node, self.ends[node])

    def lineage(self, node: int) -> list[int]:
        """Return the path from `node` up to the root, inclusive."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parents[nodes[-1]])
        return nodes


class _Alignment(NamedTuple):
    """A partial alignment: the `last` matched child, its subtree's `pairs`, and a backpointer."""

    last: int
    size: int
    pairs: list[tuple[int, int]]
    earlier: "_Alignment | None"


def match_trees(
    left: Tree, right: Tree, left_node: int = 0, right_node: int = 0
) -> list[tuple[int, int]]:
    """Return a maximum matching of the subtrees rooted at `left_node` and `right_node`.

    Children are matched by sequence alignment, each pair weighted by the size of its own matching.
    Only children with equal labels are compared, so thousands of distinct labels are cheap.
    """
    if left.labels[left_node] != right.labels[right_node]:
        return []
    candidates_by_label = defaultdict(list)
    for candidate in reversed(right.children[right_node]):
        candidates_by_label[right.labels[candidate]].append(candidate)
    # Pareto frontier of alignments, sorted by last matched node and therefore also by size.
    frontier = [_Alignment(right_node, 1, [(left_node, right_node)], None)]
    for child in left.children[left_node]:
        for candidate in candidates_by_label[left.labels[child]]:
            pairs = match_trees(left, right, child, candidate)
            idx = bisect_left(frontier, candidate, key=_LAST)
            size = frontier[idx - 1].size + len(pairs)
            if size > frontier[bisect_right(frontier, candidate, key=_LAST) - 1].size:
                dominated = slice(idx, bisect_right(frontier, size, idx, key=_SIZE))
                frontier[dominated] = [
                    _Alignment(candidate, size, pairs, frontier[idx - 1])
                ]

    pairs, alignment = [], frontier[-1]
    while alignment:
        pairs += alignment.pairs
        alignment = alignment.earlier
    return pairs


def assign_slots(tree: Tree, seed: Tree) -> list[str]:
    """Assign each node a slot from its match in `seed`, so aligned nodes share a slot across trees.

    An unmatched node is identified by its path from the nearest matched ancestor.
    """
    matches = dict(match_trees(tree, seed))
    slots = []
    path_counts = Counter()
    for node, label in enumerate(tree.labels):
        if node in matches:
            slots.append(str(matches[node]))
        else:
            path = f"{slots[tree.parents[node]]}/{label}"
            path_counts[path] += 1
            slots.append(f"{path}#{path_counts[path]}")
    return slots
