"""Simple tree matching: the largest top-down alignment of two ordered, labelled trees."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
from xxhash import xxh64_intdigest

from fieldlore.sources.tasks import pickle_module_by_value

# A tree as one (parent index, label) pair per node. Parents precede children; siblings are ordered.
Layout = Sequence[tuple[int, str]]


def _children(tree: Layout) -> list[list[int]]:
    children = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree[1:], 1):
        children[parent].append(node)
    return children


def _assign_subtree_ids(
    tree: Layout, children: list[list[int]], ids_by_key: dict[tuple, int]
) -> list[int]:
    """Return each node's subtree id, interned in ``ids_by_key`` by label and child ids."""
    subtree_ids = [0] * len(tree)
    for node in reversed(range(len(tree))):
        key = tree[node][1], tuple(subtree_ids[child] for child in children[node])
        subtree_ids[node] = ids_by_key.setdefault(key, len(ids_by_key))
    return subtree_ids


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _align_sequences(
    left: Sequence[int], right: Sequence[int], weight_fn: Callable[[int, int], int]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a maximum-weight alignment of two sequences of subtree ids.

    The common prefix and suffix are matched directly, which is always optimal. The rest uses
    row-by-row dynamic programming, storing two bits per cell for the traceback.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from ((i, i) for i in range(prefix_len))
    yield from (
        (len(left) - offset, len(right) - offset) for offset in range(1, suffix_len + 1)
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if not left or not right:
        return
    unique_ids, inverse = np.unique(right, return_inverse=True)
    scores = np.zeros(len(right) + 1, int)
    traceback = []
    for left_id in left:
        prev_scores = scores
        weights = np.array(
            [weight_fn(left_id, right_id) for right_id in unique_ids.tolist()]
        )[inverse]
        scores = np.maximum.accumulate(
            np.append(0, np.maximum(prev_scores[1:], prev_scores[:-1] + weights))
        )
        traceback.append(
            np.packbits(
                [scores[1:] == scores[:-1], scores[1:] == prev_scores[1:]], axis=1
            )
        )
    i, j = len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        skip_right, skip_left = traceback[i][:, j // 8] & (128 >> j % 8)
        if skip_right:
            j -= 1
        elif skip_left:
            i -= 1
        else:
            yield prefix_len + i, prefix_len + j
            i, j = i - 1, j - 1


def match_trees(left: Layout, right: Layout) -> dict[int, int]:
    """Match as many nodes as possible, preserving labels, parents and sibling order."""
    left_children = _children(left)
    right_children = _children(right)
    ids_by_key = {}
    left_ids = _assign_subtree_ids(left, left_children, ids_by_key)
    right_ids = _assign_subtree_ids(right, right_children, ids_by_key)
    labels, child_ids = zip(*ids_by_key)

    def get_weight(left_id: int, right_id: int) -> int:
        return (
            match_subtrees(left_id, right_id)[0]
            if labels[left_id] == labels[right_id]
            else 0
        )

    @lru_cache(1 << 16)
    def match_subtrees(
        left_id: int, right_id: int
    ) -> tuple[int, list[tuple[int, int]]]:
        pairs = list(
            _align_sequences(child_ids[left_id], child_ids[right_id], get_weight)
        )
        return (
            1
            + sum(
                get_weight(child_ids[left_id][i], child_ids[right_id][j])
                for i, j in pairs
            ),
            pairs,
        )

    matches, stack = {}, [(0, 0)]
    while stack:
        left_node, right_node = stack.pop()
        matches[left_node] = right_node
        _, pairs = match_subtrees(left_ids[left_node], right_ids[right_node])
        stack += [
            (left_children[left_node][i], right_children[right_node][j])
            for i, j in pairs
        ]
    return matches


def assign_slot_ids(layout: Layout, reference: Layout) -> list[int]:
    """Assign each node a slot id shared by the corresponding nodes across a site's pages.

    A matched node uses the index of its reference node. An unmatched node hashes its label and its
    parent's slot id, so subtrees and whole layouts missing from the reference can still be compared
    across the pages that contain them.
    """
    matches = match_trees(layout, reference)
    slot_ids = []
    for node, (parent, label) in enumerate(layout):
        if node in matches:
            slot_ids.append(matches[node])
        else:
            slot_ids.append(xxh64_intdigest(label, slot_ids[parent]) >> 1)
    return slot_ids


pickle_module_by_value(__name__)
