"""An R-tree over count vectors, for exact Jaccard similarity joins within a single task.

Tokens are hashed into groups, and each set is represented by a vector of its token counts per group. The overlap of
two sets is at most the sum of the element-wise minima of their vectors, and the upper corner of a node's bounding box
bounds that sum for every set in its subtree (Zhang et al., "An Efficient Framework for Exact Set Similarity Search
Using Tree Structure Indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from passbook.llm.arrays import lookup_sorted, offsets_of, owners, run_offsets

_FAN_OUT = 8
_MAX_SETS_PER_LEAF = 8

# The bound only prunes well with few tokens per group, so longer texts get more groups, within these limits.
_MIN_GROUPS, _MAX_GROUPS = 16, 512


def build_postings(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs, sorted by shingle and then by text."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_idx = owners(offsets)[order]
    unique_idx = run_offsets(shingles, text_idx)[:-1]
    return shingles[unique_idx], text_idx[unique_idx]


class TokenSets:
    """Token sets with their ``sizes``, count vectors (``points``) and a minimum Jaccard similarity (``percent``).

    A token unique to one set cannot contribute to any overlap, so it counts toward the size but not the vector.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, threshold_percent: int
    ) -> None:
        n_sets = len(offsets) - 1
        tokens, set_idx = build_postings(tokens, offsets)
        self.percent = threshold_percent
        self.sizes = np.bincount(set_idx, minlength=n_sets)
        sets_per_token = np.diff(run_offsets(tokens))
        is_shared = np.repeat(sets_per_token > 1, sets_per_token)
        tokens = tokens[is_shared]
        set_idx = set_idx[is_shared]
        n_groups = min(max(len(tokens) // (2 * n_sets), _MIN_GROUPS), _MAX_GROUPS)
        flat_idx = set_idx * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
        self.points = (
            np.bincount(flat_idx, minlength=n_sets * n_groups)
            .reshape(n_sets, n_groups)
            .astype(np.int32)
        )
        self._tokens = tokens[np.argsort(set_idx, kind="stable")]
        self._offsets = offsets_of(self.points.sum(axis=1))

    def overlap(self, left: int, right: int) -> int:
        """Return the exact intersection size of two different sets."""
        left_tokens, right_tokens = (
            self._tokens[self._offsets[i] : self._offsets[i + 1]] for i in (left, right)
        )
        return np.count_nonzero(lookup_sorted(left_tokens, right_tokens)[0])

    def is_enough(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


@dataclass(frozen=True)
class CountTree:
    """An R-tree node: the sets in its subtree, the upper corner of their bounding box, and their minimum size."""

    sets: TokenSets
    members: np.ndarray
    corner: np.ndarray
    least_size: int
    children: tuple[CountTree, ...]

    @classmethod
    def build(cls, sets: TokenSets, members: np.ndarray) -> CountTree:
        """Bulk-load one or more sets top-down, splitting each box on its widest dimension, including set size."""
        coordinates = np.column_stack([sets.points[members], sets.sizes[members]])
        low = coordinates.min(axis=0)
        high = coordinates.max(axis=0)
        parts = []
        if len(members) > _MAX_SETS_PER_LEAF:
            sorted_members = members[
                np.argsort(coordinates[:, np.argmax(high - low)], kind="stable")
            ]
            parts = np.array_split(
                sorted_members, min(_FAN_OUT, -(-len(members) // _MAX_SETS_PER_LEAF))
            )
        return cls(
            sets,
            members,
            high[:-1].astype(np.int32),
            low[-1],
            tuple(cls.build(sets, part) for part in parts),
        )

    def similar(
        self, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(probe, member, overlap)`` for each similar pair with different labels.

        The caller may merge labels in place between pairs. Whole nodes are then pruned, which makes clustering a
        group of near-duplicates linear in its size.
        """
        sets = self.sets
        member_labels = labels[self.members]
        if (member_labels == member_labels[0]).all():
            probes = probes[labels[probes] != member_labels[0]]
        points = sets.points[probes]
        sizes = sets.sizes[probes]
        is_candidate = sets.is_enough(
            np.minimum(points, self.corner).sum(axis=1), sizes + self.least_size
        )
        if not is_candidate.any():
            return
        probes = probes[is_candidate]
        points = points[is_candidate]
        sizes = sizes[is_candidate]
        for child in self.children:
            yield from child.similar(probes, labels)
        for member in () if self.children else self.members:
            upper_bound = np.minimum(points, sets.points[member]).sum(axis=1)
            for probe in probes[
                sets.is_enough(upper_bound, sizes + sets.sizes[member])
            ]:
                if labels[probe] != labels[member]:
                    overlap = sets.overlap(probe, member)
                    if sets.is_enough(overlap, sets.sizes[probe] + sets.sizes[member]):
                        yield probe, member, overlap
