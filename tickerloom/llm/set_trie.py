"""Set similarity join within one tile of a few hundred ordered sets, using a path-compressed trie."""

from bisect import bisect_left
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """A set whose ``tokens`` are ascending global ranks. ``size`` also counts elements unique to this set.

    Sets with the same ``group`` are already known to be connected.
    """

    group: int
    size: int
    tokens: np.ndarray


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge tokens and its subtree's max token count, min size and common group, if any."""

    edge: np.ndarray
    longest: int
    smallest: int
    group: int | None
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[OrderedSet] = field(default_factory=list)


class SetTrie:
    """A trie that merges the groups of any two sets with a Jaccard similarity of at least ``percent`` / 100."""

    def __init__(self, n_tokens: int, percent: int):
        self._percent = percent
        self._top: dict[int, _Node] = {}
        self._in_probe = np.zeros(n_tokens, bool)
        self._parents: dict[int, int] = {}

    def add(self, new_set: OrderedSet) -> None:
        """Join a set against the stored sets, then insert it."""
        self._parents.setdefault(new_set.group, new_set.group)
        self._in_probe[new_set.tokens] = True
        self._probe(new_set)
        self._in_probe[new_set.tokens] = False
        self._insert(new_set)

    def links(self) -> list[tuple[int, int]]:
        """Return ``(group, root)`` for each non-root group, where the root is the smallest id in its component."""
        return [
            (group, root)
            for group in self._parents
            if (root := self._find(group)) != group
        ]

    def _probe(self, probe: OrderedSet) -> None:
        """Traverse the trie to merge with similar sets, counting each edge's overlap once for its whole subtree.

        A subtree is pruned if the remaining tokens of the probe, or of the subtree's longest set, cannot reach the
        overlap its smallest set requires, or if all its sets are already connected to the probe.
        """
        tokens = probe.tokens.tolist()
        stack = [(node, 0, 0) for node in reversed(self._top.values())]
        while stack:
            node, depth, overlap = stack.pop()
            if node.group is not None and self._find(node.group) == self._find(
                probe.group
            ):
                continue
            remaining = min(
                len(tokens) - bisect_left(tokens, int(node.edge[0])),
                node.longest - depth,
            )
            if not self._similar(overlap + remaining, probe.size + node.smallest):
                continue
            overlap += int(np.count_nonzero(self._in_probe[node.edge]))
            for candidate in node.ending:
                if self._similar(overlap, probe.size + candidate.size):
                    min_root, max_root = sorted(
                        (self._find(probe.group), self._find(candidate.group))
                    )
                    self._parents[max_root] = min_root
            stack += [
                (child, depth + len(node.edge), overlap)
                for child in reversed(node.children.values())
            ]

    def _insert(self, new_set: OrderedSet) -> None:
        children, suffix = self._top, new_set.tokens
        while len(suffix):
            node = children.setdefault(
                int(suffix[0]),
                _Node(suffix, len(new_set.tokens), new_set.size, new_set.group),
            )
            mismatches = np.flatnonzero(
                node.edge[: len(suffix)] != suffix[: len(node.edge)]
            )
            prefix_len = (
                mismatches[0] if len(mismatches) else min(len(suffix), len(node.edge))
            )
            if prefix_len < len(node.edge):
                child = replace(node, edge=node.edge[prefix_len:])
                node.edge, node.children, node.ending = (
                    node.edge[:prefix_len],
                    {int(child.edge[0]): child},
                    [],
                )
            node.longest, node.smallest = max(node.longest, len(new_set.tokens)), min(
                node.smallest, new_set.size
            )
            if node.group is not None and self._find(node.group) != self._find(
                new_set.group
            ):
                node.group = None
            children = node.children
            suffix = suffix[prefix_len:]
            if not len(suffix):
                node.ending.append(new_set)

    def _similar(self, overlap: int, size_sum: int) -> bool:
        return 100 * overlap >= self._percent * (size_sum - overlap)

    def _find(self, group: int) -> int:
        while (parent := self._parents[group]) != group:
            self._parents[group] = self._parents[parent]
            group = parent
        return group
