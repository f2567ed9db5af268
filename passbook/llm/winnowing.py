"""Find every word window that a text shares with a benchmark, using winnowing fingerprints.

The k-gram with the minimum hash in each window is selected as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). The selection depends only on the window's words, so
two texts that share a window share its fingerprint, and extending that hit word by word recovers the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from passbook.llm.arrays import (
    distinct,
    lookup_sorted,
    owners,
    batch_slices,
    concat_ranges,
)
from passbook.llm.words import NOT_ALPHANUMERIC, Words

# Batch size for extending fingerprint hits.
_MAX_HITS_PER_BATCH = 1_000_000


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters."""
    return Words.split(texts, NOT_ALPHANUMERIC)


def guarantee_thresholds(word_counts: np.ndarray, window: int) -> np.ndarray:
    """Return each item's threshold: ``window``, or for a shorter item its length rounded down to a power of two."""
    return np.where(
        word_counts >= window,
        window,
        (1 << np.frexp(word_counts)[1].astype(np.int64)) >> 1,
    )


def winnow(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of the minimum-hash k-gram in each ``threshold``-word window, in order."""
    k = threshold // 2 + 1
    kgrams, offsets = words.shingles(k)
    width = threshold - k + 1
    count = max(len(kgrams) - width + 1, 0)
    # Pack the position into the low 32 bits, so one minimum gives both hash and position, with ties broken leftmost.
    packed = kgrams << np.uint64(32) | np.arange(len(kgrams), dtype=np.uint64)
    minima = packed[:count].copy()
    for step in range(1, width):
        np.minimum(minima, packed[step : step + count], out=minima)
    window_counts = np.maximum(words.counts - threshold + 1, 0)
    selected = (
        minima[concat_ranges(offsets[:-1], window_counts)]
        .astype(np.uint32)
        .astype(np.int64)
    )
    return kgrams[selected], selected + np.repeat(
        (words.offsets - offsets)[:-1], window_counts
    )


def fingerprints(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each k-gram selected by winnowing, deduplicated by position."""
    hashes, positions = winnow(words, threshold)
    is_new = np.diff(positions, prepend=-1) != 0
    return hashes[is_new], positions[is_new]


@dataclass(frozen=True)
class FingerprintIndex:
    """Word hashes of benchmark items, with their fingerprints and positions sorted by hash per guarantee threshold."""

    window: int
    hashes: np.ndarray
    offsets: np.ndarray
    tiers: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, texts: pa.Array, window: int) -> FingerprintIndex:
        """Index benchmark items, keeping only the first occurrence of a window that repeats within an item."""
        words, tiers = split_words(texts), {}
        thresholds = guarantee_thresholds(words.counts, window)
        item_ids = owners(words.offsets)
        for threshold in distinct(thresholds[thresholds > 0]).tolist():
            hashes, positions = winnow(words, threshold)
            selected = np.flatnonzero(thresholds[item_ids[positions]] == threshold)
            window_keys = words.shingles(threshold)[0][selected] + item_ids[
                positions[selected]
            ].astype(np.uint64)
            selected = selected[np.unique(window_keys, return_index=True)[1]]
            selected = selected[np.unique(positions[selected], return_index=True)[1]]
            selected = selected[np.argsort(hashes[selected])]
            tiers[threshold] = hashes[selected], positions[selected]
        return cls(window, words.hashes, words.offsets, tiers)

    def item_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the item that contains each word position."""
        return self.offsets.searchsorted(positions, "right") - 1

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the words in matching windows, and the text and item indices of each matching pair."""
        coverage_deltas = np.zeros(len(words.hashes) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for text_pos, item_pos in self._join(words):
            text_idx = words.offsets.searchsorted(text_pos, "right") - 1
            item_idx = self.item_of(item_pos)
            max_left = np.minimum(
                text_pos - words.offsets[text_idx], item_pos - self.offsets[item_idx]
            )
            max_right = np.minimum(
                words.offsets[text_idx + 1] - text_pos,
                self.offsets[item_idx + 1] - item_pos,
            )
            left = self._extend(words, text_pos - 1, item_pos - 1, max_left, -1)
            right = self._extend(words, text_pos, item_pos, max_right, 1)
            is_match = left + right >= np.minimum(
                self.offsets[item_idx + 1] - self.offsets[item_idx], self.window
            )
            np.add.at(coverage_deltas, (text_pos - left)[is_match], 1)
            np.add.at(coverage_deltas, (text_pos + right)[is_match], -1)
            pairs.append(distinct((text_idx << 32 | item_idx)[is_match]))
        pairs = distinct(np.concatenate(pairs))
        return np.cumsum(coverage_deltas[:-1]) > 0, pairs >> 32, pairs & (1 << 32) - 1

    def _join(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching fingerprints, in batches of bounded size."""
        for threshold, (item_hashes, item_pos) in self.tiers.items():
            hashes, text_pos = fingerprints(words, threshold)
            is_hit, starts = lookup_sorted(item_hashes, hashes)
            text_pos = text_pos[is_hit]
            starts = starts[is_hit]
            counts = item_hashes.searchsorted(hashes[is_hit], "right") - starts
            for batch in batch_slices(counts, _MAX_HITS_PER_BATCH):
                yield np.repeat(text_pos[batch], counts[batch]), item_pos[
                    concat_ranges(starts[batch], counts[batch])
                ]

    def _extend(
        self,
        words: Words,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        limits: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Count consecutive matching words from each position pair, up to a window; other hits cover the rest."""
        match_lengths = np.zeros(len(text_pos), np.int64)
        active = np.arange(len(text_pos))
        for i in range(self.window):
            active = active[limits[active] > i]
            active = active[
                words.hashes[text_pos[active] + step * i]
                == self.hashes[item_pos[active] + step * i]
            ]
            match_lengths[active] += 1
        return match_lengths
